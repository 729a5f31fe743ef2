"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are read in lower case and everything else as one gap.  The n-grams
of a text are hashed into a fixed number of buckets; per language each bucket
has a smoothed log probability, and a text's language is the one under which
its n-grams are most likely.

The model is fitted on at most ``FIT_ROWS`` labelled documents, chosen by a
hash of their id, with counts gathered by Spark.  The matrix has one row per
bucket and one column per language, so its size does not depend on the data.

Defined results: a NULL text, or one without a letter, is ``und`` with score
0.  So is every text if there is no labelled document.
"""

from __future__ import annotations

import functools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.columns import free_name
from kasaflow.llm.text import Texts, chunks

FIT_ROWS = 20_000
BUCKETS = 2**16
SIZES = (1, 2, 3, 4)
PLACES_AT_ONCE = 600_000
UNKNOWN = "und"
PREDICTION = "struct<lang:string,score:double>"


@functools.cache
def letter_table() -> np.ndarray:
    """Per code point its lower-case letter, or 0 for anything that is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all texts with 0 for gaps, and where each text starts."""
    code_points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    counted = texts.count((texts.data & 0xC0) != 0x80)
    return letter_table()[code_points], np.concatenate(([0], np.cumsum(counted)))


def buckets(chars: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each place, and which n-grams hold a letter and no double gap."""
    n = max(len(chars) - size + 1, 0)
    h, used = np.full(n, size, np.uint32), chars[:n] != 0
    gap = chars == 0
    double = np.zeros(n, bool)
    for k in range(size):
        h = (h ^ chars[k:k + n]) * np.uint32(0x01000193)
        if k:
            used = used | ~gap[k:k + n]
            double |= gap[k:k + n] & gap[k - 1:k - 1 + n]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (h >> np.uint32(16)) % np.uint32(BUCKETS), used & ~double


@dataclass
class LanguageModel:
    """Per bucket and language a log probability, and each language's prior."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The best language's number (-1: no letter) and its probability, for each text."""
        chars, start = letters(texts)
        total = np.tile(self.log_prior, (len(texts), 1))
        for size in SIZES:
            at, used = buckets(chars, size)
            first = np.minimum(start[:-1], len(at))
            last = np.clip(start[1:] - size + 1, first, len(at))
            for i in range(0, len(at), PLACES_AT_ONCE):  # only a very long text takes more than one turn
                value = self.log_probability[at[i:i + PLACES_AT_ONCE]] * used[i:i + PLACES_AT_ONCE, None]
                before = np.concatenate((np.zeros((1, len(self.languages))), np.cumsum(value, axis=0, dtype=np.float64)))
                total += before[np.clip(last - i, 0, len(value))] - before[np.clip(first - i, 0, len(value))]
        some = np.concatenate(([0], np.cumsum(chars != 0)))
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = some[start[1:]] > some[start[:-1]]
        return np.where(known, best, -1), np.where(known, share, 0.0)


def _bucket_counts(batches):
    """Counts of (language, bucket) for each batch of labelled texts."""
    for batch in batches:
        names, code = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
        counts, at = np.zeros((len(names), BUCKETS), np.int64), 0
        for texts in chunks(batch["text"]):
            chars, start = letters(texts)
            owner = code[at:at + len(texts)]
            for size in SIZES:
                bucket, used = buckets(chars, size)
                place = np.arange(len(bucket))
                text = np.searchsorted(start, place, side="right") - 1
                used &= place + size <= start[text + 1]
                cell = owner[text[used]] * BUCKETS + bucket[used]
                counts += np.bincount(cell, minlength=counts.size).reshape(counts.shape)
            at += len(texts)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[lang], pa.string()), pa.array(bucket, pa.int32()), pa.array(counts[lang, bucket])],
            names=["lang", "bucket", "n"])


def fit_language_model(labelled: DataFrame, fit_rows: int = FIT_ROWS, smoothing: float = 0.5) -> LanguageModel | None:
    """Fits the model on ``labelled`` (``doc_id``, ``text``, ``lang``); None without a labelled row.

    Where there are more than ``fit_rows`` documents, those with the lowest
    hashes of their id are used.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = F.xxhash64("doc_id")
    limit = rows.select(order.alias("h")).orderBy("h").limit(fit_rows).agg(F.max("h")).first()[0]
    if limit is None:
        return None
    counted = (rows.where(order <= limit).select("lang", "text")
               .mapInArrow(_bucket_counts, "lang string, bucket int, n bigint")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counted["lang"].to_pylist()))
    if not languages:
        return None
    table = np.full((BUCKETS, len(languages)), smoothing)
    column = np.searchsorted(np.array(languages, object), np.array(counted["lang"].to_pylist(), object))
    table[counted["bucket"].to_numpy(), column] += counted["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32),
                         np.full(len(languages), -np.log(len(languages))))


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` plus ``language`` (``_language`` if taken): ``lang`` and ``score``, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        model = shared.value
        if model is None:
            best, score, names = np.full(len(column), -1), np.zeros(len(column)), np.array([UNKNOWN], object)
        else:
            parts = [model.predict(texts) for texts in chunks(column, 500_000)]
            best = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
            score = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
            names = np.array([*model.languages, UNKNOWN], object)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], names=["lang", "score"])

    predict.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return docs.withColumn(free_name(docs, "language"), F.arrow_udf(predict, PREDICTION)("text"))
