"""The corpus pipeline from end to end, and operators on tables whose column names clash with theirs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kasaflow.llm.decontamination import find_benchmark_text, index_benchmark
from kasaflow.llm.language_id import fit_language_model, predict_language
from kasaflow.llm.lm_scoring import fit_models, score_documents
from kasaflow.llm.mixing import mix_sources
from kasaflow.llm.running import add_stored_place
from kasaflow.llm.sharding import shard_documents

from made_up import prose


def test_columns_with_names_of_added_ones_stay(documents):
    names = ["size", "source_size", "target", "position", "shard", "slot", "lm", "language", "matches", "_rank", "_order"]
    docs = documents.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    none = documents.sparkSession.createDataFrame([], "item_id bigint, text string")
    for added, out in {
            "_position": mix_sources(docs), "_slot": shard_documents(docs, 4), "_lm": score_documents(docs, fit_models(docs, docs.limit(9))),
            "_language": predict_language(docs, fit_language_model(docs)),
            "_matches": find_benchmark_text(docs, index_benchmark(none))}.items():
        assert out.columns[:len(docs.columns)] == docs.columns and added in out.columns
        assert all(r[name] == f"{name}{r.doc_id}" for r in out.select("doc_id", *names).collect() for name in names)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up for the test: 400 documents of three sources with copies, poor texts and a benchmark passage."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = prose(999, 30).replace("\n", " ")
    rows = [(i, prose(i, 80 + i % 50), "en", f"s{i % 3}", 7, f"note {i}") for i in range(400)]
    rows += [(500 + i, prose(i, 80 + i % 50) + " again", "en", "s1", 7, "copy") for i in range(20)]
    rows += [(600, "too short", "en", "s0", 7, "short"), (601, None, None, None, None, None),
             (602, prose(700, 100) + "\n" + passage, "en", "s0", 7, "leak")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, shard string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 400, 2)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


def test_pipeline_keeps_clean_documents_and_their_columns(spark, folder):
    folder, passage = folder
    out = corpus_pipeline.run(spark, folder).cache()
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "_shard", "slot"]
    ids = {r.doc_id for r in out.collect()}
    assert ids & set(range(500, 602)) == set() and len(ids & set(range(400))) > 300
    assert not any(passage in (r.text or "") for r in out.collect())
    assert all(r.shard == f"note {r.doc_id}" for r in out.collect() if r.doc_id < 400)


def test_slots_follow_the_order_of_the_mix(spark, folder):
    mixed = mix_sources(spark.read.parquet(f"{folder[0]}/documents.parquet").drop("shard"))
    path = f"{folder[0]}/mixed"
    mixed.write.parquet(path)
    docs = add_stored_place(spark.read.parquet(path), "place")
    rows = shard_documents(docs, 4, "place").orderBy("shard", "slot").collect()
    for a, b in zip(rows, rows[1:]):
        assert a.shard != b.shard or (a.position <= b.position and b.slot == a.slot + 1)
