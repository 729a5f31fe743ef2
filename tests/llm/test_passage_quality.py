"""The passage model: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kasaflow.llm import passage_quality as P
from kasaflow.llm.text import chunks

from made_up import prose


def test_passages_cover_every_word():
    texts = next(chunks(pa.array([prose(1, 200), None, "", " \n", "one", prose(2, 64), prose(3, 65)])))
    features, first = P.passage_features(texts)
    assert np.diff(first).tolist() == [4, 1, 1, 1, 1, 1, 2] and features.shape == (11, P.FEATURES)
    alone = [P.passage_features(next(chunks(pa.array([t]))))[0] for t in (prose(2, 64), prose(3, 65))]
    assert np.allclose(features[8:9, -P.WORD_BUCKETS - 2:], alone[0][:, -P.WORD_BUCKETS - 2:])
    assert np.allclose(features[9:, -P.WORD_BUCKETS - 2:], alone[1][:, -P.WORD_BUCKETS - 2:])


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    first, labels = np.array([0, 3, 4, 9]), np.array([1.0, 0, 1])
    features = rng.normal(size=(9, 5))
    shapes = {"mean": 5, "encode": (5, 4), "encode_bias": 4, "content": (4, 4), "gate": (4, 4), "attend": 4, "judge": 4, "judge_bias": 1}
    w = {k: rng.normal(size=s) for k, s in shapes.items()}

    def loss(w):
        p = P.PassageModel(0.5, w).score(features, first)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in P._gradients(w, features, first, labels).items():
        at = tuple(0 for _ in np.shape(w[name]))
        up, down = ({**w, name: w[name].copy()} for _ in range(2))
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        assert abs((loss(up) - loss(down)) / 2e-5 - slope[at]) < 1e-6


def test_one_poor_passage_is_found_in_unseen_documents(spark):
    """Made up for the test: bad documents hold one passage of symbols among good ones."""
    rows = []
    for i in range(600):
        passages = [prose(i * 7 + k, 64) for k in range(1 + i % 5)]
        if i % 3 == 0:
            passages[i % len(passages)] = prose(i, 64).replace(" ", "$$ ")
        rows.append((i, "\n".join(passages), int(i % 3 != 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = P.fit_passage_model(table.drop("quality"), table.where("doc_id % 5 != 0").select("doc_id", "quality"))
    out = P.score_quality(table, model).where("doc_id % 5 = 0").toPandas()
    assert ((out.quality_score > 0.5) == (out.quality == 1)).mean() > 0.95


def test_odd_rows_get_scores(spark, documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (200, 0), (200, 0), (7, None)], "doc_id bigint, quality int")
    clashing = documents.withColumns({"quality": F.lit("x"), "quality_score": F.lit(None).cast("string")})
    model = P.fit_passage_model(clashing, labels)
    out = P.score_quality(clashing, model).toPandas()
    assert len(out) == documents.count() and out.quality_score.between(0, 1).all()
    assert P.fit_passage_model(documents, labels.limit(0)).prior == 0.5
    assert P.fit_passage_model(documents, labels.where("quality = 1")).prior == 1
    assert P.score_quality(no_documents, model).count() == 0
    few = P.fit_passage_model(documents, labels, fit_bytes=30_000)
    assert few.weights is not None
