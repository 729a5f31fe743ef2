"""Simple filters over texts that can be applied in any order.

Every filter has a one-letter name.  :func:`failed_filters` tells for each
document which ones it fails, whatever the others say.

Defined results: a NULL text is read as an empty one.  A row without an id is
never told to repeat another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.text import Texts, chunks, find_words, hash_ranges, mix
from kasaflow.session import checkpointed

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"

#: Few words; few different words; many capitals; any symbol; the text of a lower id.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
#: Rows with equal texts are spread over this many tasks.
SLOTS = 64

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_IS_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))


def failed_by_content(texts: Texts) -> np.ndarray:
    """Per text the failed filters among the first four, as bits in the order of ``FILTERS``."""
    words = find_words(texts)
    n_words, owner = words.per_text(), words.text_of_word()
    keys = mix(hash_ranges(texts.data, words.start, words.end) + owner.astype(np.uint64))
    _, firsts = np.unique(keys, return_index=True)
    n_distinct = np.bincount(owner[firsts], minlength=len(texts))
    n_chars = texts.count((texts.data & 0xC0) != 0x80)
    failed = (n_words < MIN_WORDS, 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
              100 * texts.count(_IS_CAPITAL[texts.data]) > MAX_CAPITALS_PERCENT * n_chars,
              texts.count(_IS_SYMBOL[texts.data]) > 0)
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def content_column(text: Column | str) -> Column:
    """:func:`failed_by_content` of a text column."""

    def judge(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int32), *(failed_by_content(t) for t in chunks(column))]), pa.int32())

    judge.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(judge, "int")(text)


def failed_filters(docs: DataFrame, *kept: str) -> DataFrame:
    """``doc_id``, the columns ``kept`` and ``failed``, which has bit i set if filter i fails.

    Equal texts are found by 128 bits of hash.  Each group of them is counted
    in slots first, so that no task receives a large group whole.
    """
    text = F.coalesce("text", F.lit(""))
    judged = checkpointed(docs.select(
        "doc_id", *kept, F.xxhash64(text).alias("_k1"), F.xxhash64(F.lit(1), text).alias("_k2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("_slot"), content_column("text").alias("failed")))
    slots = judged.groupBy("_k1", "_k2", "_slot").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n"))
    firsts = (slots.groupBy("_k1", "_k2").agg(F.min("low").alias("_first"), F.sum("n").alias("n"),
                                             F.collect_set("_slot").alias("slots"))
              .where("n > 1").select("_k1", "_k2", "_first", F.explode("slots").alias("_slot")))
    is_copy = F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))
    return (judged.join(firsts, ["_k1", "_k2", "_slot"], "left")
            .select("doc_id", *kept, (F.col("failed") + F.when(is_copy, _COPY).otherwise(0)).alias("failed")))
