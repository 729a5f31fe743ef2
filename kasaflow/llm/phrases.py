"""Phrases whose words occur together more often than apart.

Phrases of up to three words are mined shard by shard.  A phrase that occurs
``least`` times in all occurs at least ``least / shards`` times in one shard,
so each shard, a fixed number of groups of input partitions, is counted
completely at that lower support.  What is frequent in any shard is a
candidate, unless all shards together hold it too rarely; a second pass counts
all candidates exactly over the whole input.

Shards are counted by hashes in ranges, each in a task of its own.  Between
the passes candidates are held as a bit map of ``2 ** MAP_BITS`` bits, however
many there are.  A phrase that only shares a bit with a candidate is counted
for nothing and falls to the exact support afterwards.

Defined results: a NULL text is empty, a NULL language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasaflow.llm.text import Texts, chunks, find_words, hash_ranges, hash_windows, mix
from kasaflow.session import checkpointed

MAX_WORDS = 3
LEAST_COUNT = 10
SHARDS = 2
REPORTED = 2_000
#: A phrase goes if a longer one has this share of its occurrences.
COVERED_PERCENT = 50

MAP_BITS = 28
PART_BYTES = 8_000_000
KEYS_HELD = 2_000_000
CHUNK_BYTES = 1_000_000
#: Tasks among which the phrases of one language are ranked first.
SLOTS = 16
#: A part that makes up one of this many words is sent to every task.
COMMON_PARTS = 1_000

_BYTES = np.arange(256)
_ENDS_PIECE = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_ENDS_WORD = _ENDS_PIECE | (_BYTES == 0x20) | (_BYTES == 0x09)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)


def _pack(keys: np.ndarray) -> bytes:
    """Rising 32-bit numbers as their steps, byte by byte, which compresses well."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: pa.Buffer) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _summed(both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in rising order and their summed counts; a count stands in the lowest byte of its key."""
    both = np.sort(both)
    keys = both >> np.uint64(8)
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    return keys[new], np.add.reduceat((both & np.uint64(255)).astype(np.int64), new) if len(new) else np.zeros(0, np.int64)


class Phrases:
    """All phrases of some texts, told apart by language."""

    def __init__(self, texts: Texts, languages: list[str]):
        self.texts = Texts(_LOWER[texts.data], texts.offsets)
        self.words = find_words(self.texts, _ENDS_WORD)
        self.text_of_word = self.words.text_of_word()
        names, code = np.unique(np.array(languages, object), return_inverse=True)
        seeds = np.array([hash_ranges(name, np.array([0]), np.array([len(name)]))[0]
                          for name in (np.frombuffer(x.encode(), np.uint8) for x in names)], np.uint64)
        self._seed = seeds[code][self.text_of_word]
        self._hashes = hash_ranges(self.texts.data, self.words.start, self.words.end)
        # Rises with every text and every piece, so it is equal only inside one piece.
        self._piece = np.cumsum(_ENDS_PIECE[self.texts.data])[self.words.start] + self.text_of_word

    def of_size(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the key of every run of ``n`` words inside a piece."""
        count = max(len(self._piece) - n + 1, 0)
        first = np.flatnonzero(self._piece[:count] == self._piece[n - 1:])
        return first, mix(hash_windows(self._hashes, n)[first] + self._seed[first])

    def word_column(self) -> pa.Array:
        """The words as an Arrow column."""
        inside = self.texts.data[~_ENDS_WORD[self.texts.data]]
        ends = np.concatenate(([0], np.cumsum(self.words.end - self.words.start))).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.words.start), pa.py_buffer(ends), pa.py_buffer(inside))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str], Phrases]]:
    """Shard, languages and phrases of some texts at a time."""
    for batch in batches:
        languages, at = batch["lang"].to_pylist(), 0
        for texts in chunks(batch["text"], CHUNK_BYTES):
            some = languages[at:at + len(texts)]
            yield batch["shard"][0].as_py(), some, Phrases(texts, some)
            at += len(texts)


def _frequent_in_a_shard(docs: DataFrame, least: int, shards: int, max_words: int) -> np.ndarray:
    """The bit map of all phrases that reach their share of ``least`` in a shard."""
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    bits = min(max(1, (size // PART_BYTES).bit_length()), MAP_BITS - 3)
    local = -(-least // shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = [], 0

        def packed() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            held.clear()
            new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
            counts = np.minimum(np.diff(np.append(new, len(keys))), 255).astype(np.uint8)
            keys = keys[new]
            ends = np.searchsorted(keys >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
            short = (keys >> np.uint64(32 - bits)).astype(np.uint32)
            used = np.flatnonzero(np.diff(ends))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), shard, np.int32)), pa.array(used.astype(np.int32)),
                 pa.array([_pack(short[ends[i]:ends[i + 1]]) for i in used], pa.binary()),
                 pa.array([counts[ends[i]:ends[i + 1]].tobytes() for i in used], pa.binary())],
                names=["shard", "part", "keys", "counts"])

        for shard, _, phrases in _read(batches):
            held += [phrases.of_size(n)[1] for n in range(1, max_words + 1)]
            if sum(map(len, held)) > KEYS_HELD:
                yield packed()
        if held:
            yield packed()

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received: dict[int, dict[int, list[np.ndarray]]] = {}
        for batch in batches:
            for shard, part, keys, counts in zip(*(batch.column(i) for i in range(4))):
                both = _unpack(keys.as_buffer()) << np.uint64(8)
                both |= np.frombuffer(counts.as_buffer(), np.uint8)
                received.setdefault(part.as_py(), {}).setdefault(shard.as_py(), []).append(both)
        for part, of_shard in received.items():
            marked = np.zeros(2 ** (MAP_BITS - bits), bool)
            shard_sums = [_summed(np.concatenate(some)) for some in of_shard.values()]
            often = np.unique(np.concatenate([keys[counts >= local] for keys, counts in shard_sums]))
            # All shards are counted completely, so what they hold together can rule a phrase out.
            keys, counts = _summed(np.concatenate([keys << np.uint64(8) | np.minimum(counts, 255).astype(np.uint64)
                                                   for keys, counts in shard_sums]))
            often = often[counts[np.searchsorted(keys, often)] >= min(least, 255)]
            marked[(often >> np.uint64(32 - MAP_BITS + bits)).astype(np.int64)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(marked).tobytes()])],
                                             names=["part", "bits"])

    found = (docs.withColumn("shard", F.spark_partition_id() % shards)
             .mapInArrow(count, "shard int, part int, keys binary, counts binary")
             .repartition(2**bits, "part").mapInArrow(frequent, "part int, bits binary").toArrow())
    bit_map = np.zeros((2**bits, 2 ** (MAP_BITS - bits - 3)), np.uint8)
    for part, some in zip(found["part"].to_pylist(), found["bits"]):
        bit_map[part] = np.frombuffer(some.as_buffer(), np.uint8)
    return bit_map.ravel()


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS,
                  max_words: int = MAX_WORDS) -> DataFrame:
    """``lang``, ``phrase`` and its count ``n`` for all phrases that occur ``least`` times in a language.

    The empty phrase counts all words of a language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    candidates = docs.sparkSession.sparkContext.broadcast(_frequent_in_a_shard(docs, least, shards, max_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, languages, phrases in _read(batches):
            lang, words, total = pa.array(languages, pa.string()), phrases.word_column(), phrases.words.per_text()
            yield pa.RecordBatch.from_arrays([lang, pa.array([""] * len(lang), pa.string()), pa.array(total, pa.int64())],
                                             names=["lang", "phrase", "n"])
            for n in range(1, max_words + 1):
                first, keys = phrases.of_size(n)
                bit = (keys >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                known = candidates.value[bit >> 3] << (bit & 7).astype(np.uint8) & 128 != 0
                _, at, counts = np.unique(keys[known], return_index=True, return_counts=True)
                first = first[known][at]
                text = pc.binary_join_element_wise(*(words.take(pa.array(first + k)) for k in range(n)), " ")
                yield pa.RecordBatch.from_arrays(
                    [lang.take(pa.array(phrases.text_of_word[first])), text, pa.array(counts, pa.int64())],
                    names=["lang", "phrase", "n"])

    return (docs.withColumn("shard", F.lit(0)).mapInArrow(count, "lang string, phrase string, n bigint")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")))


def _with_part_counts(parts: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``parts`` plus the count ``n`` of each ``part``.

    Parts that make up a thousandth of all words, of which there are at most a
    thousand for each number of words, stand in the most rows and go to every
    task.  The others are joined by a shuffle.
    """
    known = phrases.select("lang", F.col("phrase").alias("part"), "n")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(known.where(F.col("n") * COMMON_PARTS >= n_words))
    rare = parts.join(common, ["lang", "part"], "left_anti").join(known, ["lang", "part"])
    return parts.join(common, ["lang", "part"]).unionByName(rare)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED,
                 covered_percent: int = COVERED_PERCENT, shards: int = SHARDS, max_words: int = MAX_WORDS) -> DataFrame:
    """The ``reported`` best phrases of two or more words for each ``lang``.

    A phrase of count ``a``, cut into parts of counts ``l`` and ``r``, scores
    ``a * a / (l * r)`` in whole millionths; its lowest cut counts.  Phrases
    that mostly occur inside one longer phrase are left out.  ``n`` is the
    number of words in the language.
    """
    counts = checkpointed(phrase_counts(docs, least, shards, max_words))
    totals, phrases = counts.where("phrase = ''").select("lang", "n"), counts.where("phrase != ''")
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
            .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).where("size(words) > 1"))
    side = lambda name, start, length, longest: F.struct(
        F.lit(name).alias("side"), F.array_join(F.slice("words", start, length), " ").alias("part"), longest.alias("longest"))
    rest = F.size("words") - F.col("k")
    parts = cuts.select("lang", "phrase", "a", "k", F.inline(F.array(
        side("l", F.lit(1), F.col("k"), rest == 1), side("r", F.col("k") + 1, rest, F.col("k") == 1))))

    exact = lambda c: c.cast("decimal(14,0)")
    score = lambda l, r: F.call_function(
        "div", F.lit(1_000_000).cast("decimal(7,0)") * exact(F.col("a")) * exact(F.col("a")), exact(l) * exact(r))
    of = lambda k, name: F.max(F.when((F.col("k") == k) & (F.col("side") == name), F.col("n"))).alias(f"{name}{k}")
    ks = range(1, max_words)
    each_cut = (F.struct(score(F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                         F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in ks)
    scored = (_with_part_counts(parts, phrases, totals).groupBy("lang", "phrase")
              .agg(F.max("a").alias("a"), *(of(k, name) for k in ks for name in "lr"))
              .withColumn("cut", F.array_min(F.filter(F.array(*each_cut), lambda c: c["score"].isNotNull())))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    longer = (parts.where("longest AND part LIKE '% %'").groupBy("lang", F.col("part").alias("phrase"))
              .agg(F.max("a").alias("longer")))
    free = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))).drop("longer"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slot = F.pmod(F.xxhash64("phrase"), F.lit(SLOTS))
    best = (free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", slot).orderBy(*order)))
            .where(F.col("rank") <= reported)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= reported))
    return (best.join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"))
