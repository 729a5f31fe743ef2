"""From raw documents to training shards.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)``,
where ``folder`` also holds the tables ``labels`` and ``benchmark``, and
returns the documents it keeps; the last adds ``shard`` and ``slot``.
:func:`run` stores every stage's result before the next one reads it.

    spark-submit corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from kasaflow.llm.columns import free_name
from kasaflow.llm.decontamination import index_benchmark, remove_benchmark_text
from kasaflow.llm.mixing import mix_sources
from kasaflow.llm.near_duplicates import drop_duplicates
from kasaflow.llm.quality import fit_quality_model, judge_quality
from kasaflow.llm.queries import table
from kasaflow.llm.running import add_stored_place
from kasaflow.llm.sharding import shard_documents, write_shards
from kasaflow.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the fixed rules or look unlike labelled good ones."""
    verdict = "_quality"
    judged = judge_quality(docs, fit_quality_model(docs, table(spark, folder, "labels")), verdict)
    return judged.where(f"{verdict}.kept").select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of exact and near copies."""
    return drop_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts benchmark passages out, and drops documents that mostly consist of them."""
    return remove_benchmark_text(docs, index_benchmark(table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each source to its target; a document may be left out or repeated."""
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into shards of nearly equal bytes, words and rows, each in the order of the mix."""
    place = free_name(docs, "place")
    return shard_documents(add_stored_place(docs, place), order=place).drop(place)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    write_shards(run(session, sys.argv[1]), sys.argv[2])
