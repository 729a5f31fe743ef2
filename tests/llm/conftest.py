"""Small tables for the training-data operators, with the odd rows they must stand."""

from __future__ import annotations

import pytest
from made_up import prose


@pytest.fixture(scope="session")
def documents(spark):
    """Normal, copied, empty, NULL and very long texts; a clashing extra column."""
    rows = [(i, prose(i, 60 + 7 * i), ["en", "de", None][i % 3], ["a", "b", None][i % 3], i) for i in range(40)]
    rows += [(100 + i, prose(3, 81), "en", "a", 0) for i in range(5)]
    rows += [(200, None, None, None, None), (201, "", "en", "b", 0), (202, " \n\t ", None, "b", 3),
             (203, prose(9, 30_000), "en", "a", 0), (204, "one two", "en", "c", 0), (205, None, "en", "c", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, size int").cache()


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
