"""The training-data operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, reads whole tables
(``<folder>/<name>.parquet``) and returns one row per document, page or
conversation.  Texts, spans and shards come from the operators; the columns
returned here are digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasaflow.llm import chat
from kasaflow.llm.decontamination import find_benchmark_text, index_benchmark
from kasaflow.llm.filter_audit import audit_filters
from kasaflow.llm.language_id import fit_language_model, predict_language
from kasaflow.llm.lm_scoring import fit_models, score_documents
from kasaflow.llm.main_text import main_text
from kasaflow.llm.mixing import mix_sources
from kasaflow.llm.near_duplicates import duplicate_groups
from kasaflow.llm.passage_quality import fit_passage_model, score_quality
from kasaflow.llm.phrases import collocations
from kasaflow.llm.quality import COUNTS, fit_quality_model, judge_quality
from kasaflow.llm.sharding import shard_documents
from kasaflow.llm.text_filters import FILTERS, failed_filters
from kasaflow.llm.token_counts import token_count

#: Texts with more tokens than this don't fit a training sequence.
SEQUENCE_TOKENS = 2048
#: Documents with a lower quality score are predicted to be bad.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8_bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the result."""
    formatted = chat.format_chats(conversations)
    turns = chat.read_turns("formatted")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumn("turns", turns).withColumn("learned", chat.learned_text("segments"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(spoken, 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"),
                    "n_misplaced", "complete"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document in one of 16 shards of nearly equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", (utf8_bytes("text") + 1).alias("size"), F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("bigint"),
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    used = F.col("position").isNotNull()
    return (mix_sources(docs, keep_untaken=True).groupBy("doc_id")
            .agg(F.max("size").alias("size"), F.max("source_size").alias("source_size"),
                 F.max("target").alias("target"), F.sum(F.when(used, F.col("size")).otherwise(0)).alias("taken"),
                 F.min("position").alias("first_position")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact and near copies of every document."""
    return duplicate_groups(table(spark, folder, "documents"))


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document against documents labelled good and not toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    good = table(spark, folder, "labels").where("quality = 1 AND toxic = 0")
    return score_documents(docs, fit_models(docs, good)).select("doc_id", "lm.*")


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every whole document; by default under a word vocabulary in ``$TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (docs.select("doc_id", utf8_bytes("text").alias("n_bytes"), token_count(spark, "text", path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    return (predict_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, table(spark, folder, "labels"))
    return judge_quality(docs, model).select(
        "doc_id", *(f"quality.{c}" for c in COUNTS), "quality.base_failed", "quality.kept", "quality.score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words they cover."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, index_benchmark(table(spark, folder, "benchmark")))
    ids = F.array_sort(F.transform("matches.items", lambda i: i.cast("string")))
    return found.select("doc_id", "matches.n_words", "matches.n_hit",
                        F.size("matches.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        (F.col("matches.n_hit") > 0).alias("contaminated"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_passage_model(docs, table(spark, folder, "labels").where(~held_out))
    return (score_quality(docs, model, "score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    F.when(F.col("score") >= LEAST_QUALITY, 1).otherwise(0).alias("predicted")))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The words that belong together in each language."""
    return collocations(table(spark, folder, "documents"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source in every order, and how many good and toxic documents."""
    docs = table(spark, folder, "documents").withColumn("part", F.coalesce("source", F.lit("")))
    marks = (table(spark, folder, "labels").groupBy("doc_id")
             .agg((F.max(F.when(F.col("quality") == 1, 1).otherwise(0))
                   + F.max(F.when(F.col("toxic") == 1, 2).otherwise(0))).alias("marked")))
    rows = failed_filters(docs, "part").join(marks, "doc_id", "left").fillna(0, ["marked"])
    return audit_filters(rows, FILTERS, ["good", "toxic"])
