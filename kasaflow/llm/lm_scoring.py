"""Language-model scoring by cross-entropy difference.

Two bigram models, one of target documents and one of all others, share one
vocabulary, one set of bigrams and one smoothing, so they differ only in what
their documents say.  A document's score is the mean over its words of the
target model's loss minus the background model's: the lower, the more the
text reads like the target.

Counts come from every word of every document.  Words and bigrams that occur
``LEAST_COUNT`` times or more are known, however large the corpus is; other
words are read as one unknown word, other bigrams are left to the single-word
model.

The log-probability of a text is a sum: that of as many unknown words, plus a
gain for every known word and every known bigram in it.  The gains are a
distributed table.  Tasks hold only the most frequent ones (at most
``2 / HELD_SHARE``), which no join could spread evenly; a document's other
words and bigrams are counted and joined to the table, a share of the keys at
a time, so that what is on disk at once stays small.  Gains are whole
multiples of ``1 / UNIT``, so sums don't depend on the order of rows.

Defined results: NULL and wordless texts have no losses and no score.  Without
any target document all scores are near 0.  Extra columns pass through;
a column ``lm`` that is there already stays, and the new one is ``_lm``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.columns import free_name
from kasaflow.llm.text import Texts, chunks, find_words, hash_ranges
from kasaflow.operators.keys import lookup_join
from kasaflow.session import checkpointed, materialize, scratch_scope

LEAST_COUNT = 2
BIGRAM_WEIGHT = 0.7
HELD_SHARE = 1e-6
UNIT = 2**24
KEYS_HELD = 2_000_000
ROWS_SENT = 100_000
#: Bytes of text whose words and bigrams one task adds up.
PART_BYTES = 8_000_000
#: Counting reads all texts this many times, each for an equal share of the keys, so that less is on disk at once.
COUNT_TURNS = 2
#: The same for scoring.
SCORE_TURNS = 3

#: What stands before a word counted by itself, and before a text's first word.
ALONE, START = np.uint64(0), np.uint64(1)


def _with_words_before(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word by itself, then every word after the one before it.

    Gives the hash of what stands before, the key and the text of each.  A
    key is the word's hash, changed by what stands before it.
    """
    words = find_words(texts)
    hashes = hash_ranges(texts.data, words.start, words.end)
    before = np.concatenate(([START], hashes))[:len(hashes)]
    before[words.first[:-1][words.per_text() > 0]] = START
    turned = (before << np.uint64(1)) | (before >> np.uint64(63))
    return (np.concatenate((np.full(len(hashes), ALONE), before)), np.concatenate((hashes, hashes ^ turned)),
            np.tile(words.text_of_word(), 2))


def _word(before: str, key: str) -> Column:
    """The hash of the word in a key."""
    turned = F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63))
    return F.col(key).bitwiseXOR(turned)


def _summed(before: np.ndarray, keys: np.ndarray, target: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One column for each key in rising order: what stands before, key, sums of ``target`` and of ``total``."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    if not len(new):
        return np.zeros((4, 0), np.int64)
    return np.stack([before[order[new]].view(np.int64), keys[new].view(np.int64),
                     np.add.reduceat(target[order], new, dtype=np.int64),
                     np.add.reduceat(total[order], new, dtype=np.int64)])


def _counts(docs: DataFrame, parts: int, turn: int) -> DataFrame:
    """``before``, ``key``, ``target`` and ``background``: how often each word and bigram occurs in both parts.

    ``docs`` has ``text`` and ``is_target``.  Only the keys of this ``turn``
    of ``COUNT_TURNS`` are counted.  Bigrams that occur less than
    ``LEAST_COUNT`` times are left out.  Tasks add up their keys and send them
    as packed arrays to ``parts`` ranges of keys.
    """
    bounds = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            before, keys, flags = (np.concatenate(x) for x in zip(*held))
            held.clear()
            sums = _summed(before, keys, flags, np.ones(len(keys), np.int8))
            ends = np.concatenate(([0], np.searchsorted(sums[1].view(np.uint64), bounds), [sums.shape[1]]))
            for some in np.array_split(np.flatnonzero(np.diff(ends)), 8):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some.astype(np.int32)),
                     pa.array([sums[:, ends[i]:ends[i + 1]].tobytes() for i in some], pa.binary())], names=["part", "sums"])

        for batch in batches:
            flags, at = batch["is_target"].to_numpy(zero_copy_only=False).astype(np.int8), 0
            for texts in chunks(batch["text"]):
                before, keys, owner = _with_words_before(texts)
                mine = keys % np.uint64(COUNT_TURNS) == turn
                held.append((before[mine], keys[mine], flags[at + owner[mine]]))
                at += len(texts)
                if sum(len(k) for _, k, _ in held) > KEYS_HELD:
                    yield from packed()
        if held:
            yield from packed()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.frombuffer(x.as_buffer(), np.int64).reshape(4, -1) for batch in batches for x in batch["sums"]]
        if not sums:
            return
        before, keys, target, total = np.concatenate(sums, axis=1)
        sums = _summed(before, keys.view(np.uint64), target, total)
        before, keys, target, total = sums[:, (sums[0] == int(ALONE)) | (sums[3] >= LEAST_COUNT)]
        for i in range(0, len(keys), ROWS_SENT):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[i:i + ROWS_SENT]) for x in (before, keys, target, total - target)],
                names=["before", "key", "target", "background"])

    return (docs.select("text", "is_target").mapInArrow(count, "part int, sums binary")
            .repartitionById(parts, "part").select("sums")
            .mapInArrow(add, "before bigint, key bigint, target bigint, background bigint"))


@dataclass
class HeldGains:
    """What every task holds: loss of an unknown word [model], sorted keys and their gains [model, key]."""

    unknown: np.ndarray
    keys: np.ndarray
    gains: np.ndarray

    def split(self, texts: Texts, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words and held gains [model, text] of each text; text, key and count of all that is not held.

        Gains and keys are those of this ``turn`` of ``SCORE_TURNS`` only.
        """
        _, keys, owner = _with_words_before(texts)
        n_words = np.bincount(owner, minlength=len(texts)) // 2
        mine = keys.view(np.int64) % SCORE_TURNS == turn
        keys, owner = keys[mine], owner[mine]
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        gains = np.array([np.bincount(owner[known], g[at[known]], minlength=len(texts)) for g in self.gains])
        keys, owner = keys[~known], owner[~known]
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])))[:len(keys)])
        return n_words, gains.astype(np.int64), owner[new], keys[new], np.diff(np.append(new, len(keys)))


@dataclass
class ModelPair:
    """Both models: the gains that every task holds, and the table of all others."""

    held: HeldGains
    others: DataFrame


def fit_models(docs: DataFrame, target_ids: DataFrame, held_share: float = HELD_SHARE) -> ModelPair:
    """Fits both models on all of ``docs``: the target on those in ``target_ids``, the background on all others.

    Words and bigrams of at least ``held_share`` of all words are held by every
    task; this changes no score.
    """
    targets = target_ids.select(F.col("doc_id").alias("target_id")).where("target_id IS NOT NULL").distinct()
    marked = (lookup_join(docs.select("doc_id", "text").where("text IS NOT NULL"), targets, "doc_id", "target_id",
                          "left", ["text"])
              .select("text", F.col("target_id").isNotNull().alias("is_target")))
    both, alone = F.col("target") + F.col("background"), F.col("before") == int(ALONE)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(size // PART_BYTES // COUNT_TURNS + 1, docs.sparkSession.sparkContext.defaultParallelism)
    with scratch_scope(docs.sparkSession):  # scoring needs the gains only
        counts = reduce(DataFrame.union, [materialize(_counts(marked, ranges, turn), "counts") for turn in range(COUNT_TURNS)])

        words, known = counts.where(alone), both >= LEAST_COUNT
        parts = ("target", "background")
        sums = words.agg(F.count_if(known).alias("known"), *(F.sum(p).alias(p) for p in parts),
                         *(F.sum(F.when(~known, F.col(p))).alias(f"rare_{p}") for p in parts)).first()
        size = {p: (sums[p] or 0) + sums["known"] + 1 for p in parts}
        unknown = {p: ((sums[f"rare_{p}"] or 0) + 1) / size[p] for p in parts}

        def whole(gain: Column) -> Column:
            return F.round(gain * UNIT).cast("bigint")

        words = words.where(known).select(F.col("key").alias("word"), both.alias("n"),
                                          *((F.col(p) + 1) / F.lit(float(size[p])) for p in parts)).toDF("word", "n", *parts)
        word_gains = words.select(F.col("word").alias("key"), "n",
                                  *(whole(F.log(F.col(p) / unknown[p])).alias(p) for p in parts))

        bigrams = counts.where(~alone).select("before", "key", _word("before", "key").alias("last"), *parts)
        contexts = bigrams.groupBy(F.col("before").alias("context")).agg(*(F.sum(p).alias(f"context_{p}") for p in parts))
        placed = lookup_join(bigrams, materialize(contexts, "contexts"), "before", "context", salt_columns=["key"])
        placed = lookup_join(placed, words.select("word", *(F.col(p).alias(f"word_{p}") for p in parts)), "last", "word",
                             salt_columns=["key"])
        bigram_gains = placed.select("key", both.alias("n"), *(
            whole(F.log1p(BIGRAM_WEIGHT * F.col(p) / (F.col(f"context_{p}") + 1)
                          / ((1 - BIGRAM_WEIGHT) * F.col(f"word_{p}")))).alias(p) for p in parts))

        gains = checkpointed(word_gains.union(bigram_gains))
        frequent = F.col("n") >= F.lit(held_share * ((sums["target"] or 0) + (sums["background"] or 0)))
    held = gains.where(frequent).select("key", *parts).toArrow()
    keys = held["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return ModelPair(HeldGains(-np.log([(1 - BIGRAM_WEIGHT) * unknown[p] for p in parts]), keys[order],
                               np.stack([held[p].to_numpy()[order] for p in parts])),
                     gains.where(~frequent).select("key", *(F.col(p).alias(f"other_{p}") for p in parts)))


def score_documents(docs: DataFrame, models: ModelPair) -> DataFrame:
    """``docs`` plus ``lm``: ``n_words``, both losses per word and their difference ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(models.held)
    row = F.xxhash64("doc_id", "text")

    def split(turn: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, with its held gains, and one for each of its other words and bigrams."""
        for batch in batches:
            rows, start = batch["_row"].to_numpy(), 0
            for texts in chunks(batch["text"]):
                n_words, gains, owner, keys, n = shared.value.split(texts, turn)
                own = rows[start:start + len(texts)]
                start += len(texts)
                none = np.arange(len(own) + len(keys)) >= len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((own, own[owner]))), pa.array(np.concatenate((own, keys.view(np.int64)))),
                     pa.array(np.concatenate((n_words, n))),
                     *(pa.array(np.concatenate((g, np.zeros(len(keys), np.int64))), mask=none) for g in gains)],
                    names=["_row", "key", "n", "target", "background"])

    parts = ("target", "background")
    whole_text = F.col("target").isNotNull()

    def summed(turn: int) -> DataFrame:
        return checkpointed(
            docs.select(row.alias("_row"), "text")
            .mapInArrow(partial(split, turn), "_row bigint, key bigint, n bigint, target bigint, background bigint")
            .join(models.others.where(F.pmod("key", F.lit(SCORE_TURNS)) == turn), "key", "left")
            .where(whole_text | F.col("other_target").isNotNull())
            .groupBy("_row").agg(F.max(F.when(whole_text, F.col("n"))).alias("n_words"), F.count("target").alias("_rows"),
                                 *(F.sum(F.when(whole_text, F.col(p)).otherwise(F.col("n") * F.col(f"other_{p}"))).alias(p)
                                   for p in parts)))

    # Rows with equal ids and texts are summed together, so sums are shared by their number.
    sums = (reduce(DataFrame.union, map(summed, range(SCORE_TURNS)))
            .groupBy("_row").agg(F.max("n_words").alias("n_words"), F.max("_rows").alias("_rows"), *(F.sum(p).alias(p) for p in parts)))
    target, background = (
        F.when(F.col("n_words") > 0, F.lit(float(u)) - F.col(p) / F.col("_rows") / UNIT / F.col("n_words"))
        for p, u in zip(parts, models.held.unknown))
    scores = sums.select("_row", F.struct("n_words", target.alias("target_loss"), background.alias("background_loss"),
                                          (target - background).alias("score")).alias("lm"))
    name = free_name(docs, "lm")
    return docs.withColumn("_row", row).join(scores.withColumnRenamed("lm", name), "_row").select(*docs.columns, name)
