"""Near-duplicate documents by Order MinHash and banded alignment.

A text's 5-word windows are labelled by occurrence (first, second ... of equal
windows), so each is unique in its text.  For every hash function the sketch
takes the windows with the lowest hashes and keeps them in text order; two
texts agree on such a sample when they share these windows in the same order.
Samples are also joined in neighbouring pairs, which separates texts that only
share a common passage.

Documents that agree on a sample are compared with the lowest id among them,
so a group of any size gives one comparison per document and sample.

Where a sample still holds several groups, mostly for a passage that many
documents share, its documents are searched again by their rarest windows.
Similar texts always have one of these in common, while a shared passage is
left out unless a text consists of little else.  Each document is compared with
the shortest one it meets there, which joins most groups that belong together.
Then all documents of different groups that meet are compared, first by short
summaries of their windows, which rule out most pairs and never a similar one.

A comparison aligns the two window sequences within a band as wide as the
required similarity allows, and relates the aligned windows to all windows of
both texts.  Links of 0.8 or more are joined into connected groups.

Exact copies are joined first and sketched once.

Defined results: NULL and wordless texts group with equal texts only (NULL
with NULL).  Groups are told by ``doc_id``, so rows with equal ids share theirs;
:func:`drop_duplicates` tells such rows apart.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.text import Texts, chunks, find_words, hash_ranges, hash_windows, mix
from kasaflow.operators.groups import connected_groups
from kasaflow.operators.keys import assign_dense_ids, broadcast_if_small
from kasaflow.session import checkpointed

WINDOW_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 16
SAMPLE_WINDOWS = 3

#: How many windows tasks hold at most to tell the frequent ones.
COMMON_WINDOWS = 250_000
#: 64-bit numbers in the summary of a text's windows.
PARITY_NUMBERS = 16
#: Documents of one key that a task compares with all others of that key.
KEY_ROWS = 2_000

_MAX = np.uint64(2**64 - 1)
_SEEDS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def labelled_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every window with its occurrence number, and each text's first window.

    A text of fewer words than a window is one window.
    """
    words = find_words(texts)
    hashes, count = hash_ranges(texts.data, words.start, words.end), words.per_text()
    padded = np.concatenate((hashes, np.zeros(WINDOW_WORDS, np.uint64)))
    per_text = np.where(count > 0, np.maximum(count - WINDOW_WORDS + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(per_text)))
    owner = np.repeat(np.arange(len(texts)), per_text)
    start = np.arange(first[-1]) - first[owner] + words.first[owner]
    windows = hash_windows(padded, WINDOW_WORDS)[start]
    for i in np.flatnonzero((count > 0) & (count < WINDOW_WORDS)):
        windows[first[i]] = hash_windows(hashes[words.first[i]:words.first[i + 1]], count[i])[0]

    order = np.argsort(mix(windows + owner.astype(np.uint64)), kind="stable")
    same = np.concatenate(([False], (windows[order][1:] == windows[order][:-1]) & (owner[order][1:] == owner[order][:-1])))
    place = np.arange(len(order))
    occurrence = np.zeros(len(order), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return mix(windows ^ (occurrence * np.uint64(0xA24BAED4963EE407))), first


def sketch(texts: Texts, samples: int = SAMPLES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sketch keys of each text with words, which texts those are, and every text's windows."""
    windows, first = labelled_windows(texts)
    used = np.flatnonzero(np.diff(first))
    starts, sizes = first[used], np.diff(first)[used]
    keys = np.zeros((len(used), samples), np.uint64)
    padded = np.append(windows, np.uint64(0))
    if len(used):
        for j in range(samples):
            value = (windows ^ _SEEDS[j]) * _SEEDS[j + 128]
            value ^= value >> np.uint64(32)
            places = np.full((len(used), SAMPLE_WINDOWS), len(windows))
            for k in range(SAMPLE_WINDOWS):
                lowest = np.minimum.reduceat(value, starts)
                at = np.flatnonzero((value == np.repeat(lowest, sizes)) & (value != _MAX))
                places[np.searchsorted(starts, at, side="right") - 1, k] = at
                value[at] = _MAX
            places.sort(axis=1)
            for k in range(SAMPLE_WINDOWS):
                keys[:, j] = keys[:, j] * np.uint64(0x9E3779B97F4A7C15) + padded[places[:, k]]
    keys = mix(keys + np.arange(samples, dtype=np.uint64))
    pairs = mix(keys * np.uint64(3) + np.roll(keys, 1, axis=1))
    return np.concatenate((keys, pairs), axis=1), used, np.diff(first)


def sketch_column(text: Column | str) -> Column:
    """``windows``, the number of windows of a text column, and ``keys`` (none for texts without words)."""

    def compute(column: pa.Array) -> pa.Array:
        sizes, ends, keys = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
        for texts in chunks(column):
            found, used, size = sketch(texts)
            size_of_keys = np.zeros(len(texts), np.int64)
            size_of_keys[used] = found.shape[1]
            sizes.append(size)
            ends.append(size_of_keys)
            keys.append(found.ravel())
        starts = np.cumsum(np.concatenate(ends)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(keys).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), lists], ["windows", "keys"])

    compute.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "struct<windows:bigint,keys:array<bigint>>")(text)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned windows over all windows of both texts; 0 where it can't reach ``least``.

    ``a`` and ``b`` hold each window once.  An alignment that reaches
    ``least`` never shifts by more windows than ``band``.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = total * (1 - least) / (1 + least) + 1
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    if len(at_b) < least * (total - len(at_b)):
        return 0.0
    aligned = len(at_b)
    if aligned and (np.diff(at_b) < 0).any():
        tails: list[int] = []  # the lowest end of a rising sequence of each length
        for x in at_b.tolist():
            k = bisect_left(tails, x)
            tails[k:k + 1] = [x]
        aligned = len(tails)
    return aligned / (total - aligned) if total else 1.0


def similarity_column(a: str, b: str, least: float) -> Column:
    """The aligned similarity of two text columns."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left))
        for i in range(0, len(left), 100):
            sides = []
            for column in (left.slice(i, 100), right.slice(i, 100)):
                windows = []
                for texts in chunks(column):
                    found, first = labelled_windows(texts)
                    windows += np.split(found, first[1:-1])
                sides.append(windows)
            out[i:i + 100] = [aligned_similarity(x, y, least) for x, y in zip(*sides)]
        return pa.array(out)

    compare.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(compare, "double")(a, b)


def windows_column(text: Column | str) -> Column:
    """All labelled windows of a text column."""

    def compute(column: pa.Array) -> pa.Array:
        return _lists(labelled_windows(texts) for texts in chunks(column))

    compute.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "array<bigint>")(text)


def _lists(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """One list for each text, from the values of some texts and where each text's begin."""
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for found, first in parts:
        values.append(found)
        sizes.append(np.diff(first))
    starts = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(values).view(np.int64)))


def rarest_windows(texts: Texts, common: np.ndarray, counts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """As many of each text's rarest windows as any text of a similarity of ``least`` must share one of.

    ``common`` holds frequent windows in rising order and ``counts`` their
    numbers; all others count as equally rare and are taken by value.  Any
    order that is the same for all texts finds every similar pair.
    """
    windows, first = labelled_windows(texts)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), sizes)
    frequency = np.zeros(len(windows), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, windows), len(common) - 1)
        frequency = np.where(common[at] == windows, counts[at], 0)
    order = np.lexsort((windows, frequency, owner))
    taken = np.where(sizes > 0, sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1, 0)
    place = np.arange(len(windows)) - first[:-1][owner]
    return windows[order][place < taken[owner]], np.concatenate(([0], np.cumsum(taken)))


def by_rarest_windows(docs: DataFrame, least: float) -> DataFrame:
    """``docs`` (with ``text`` and ``windows``) once for each of its rarest windows, as ``key`` instead of the text.

    Tasks hold the frequent windows, ``COMMON_WINDOWS`` at most.
    """
    total = docs.agg(F.sum("windows")).first()[0] or 0
    frequent = (docs.select(F.explode(windows_column("text")).alias("window")).groupBy("window").count()
                .where(F.col("count") > max(total // COMMON_WINDOWS, 1)).toArrow())
    common = frequent["window"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    held = docs.sparkSession.sparkContext.broadcast((common[order], frequent["count"].to_numpy()[order]))

    def compute(column: pa.Array) -> pa.Array:
        return _lists(rarest_windows(texts, *held.value, least) for texts in chunks(column))

    compute.__annotations__ = {"column": pa.Array, "return": pa.Array}
    keys = F.arrow_udf(compute, "array<bigint>")("text")
    return docs.select(*(c for c in docs.columns if c != "text"), F.explode(keys).alias("key"))


def window_parity(texts: Texts) -> np.ndarray:
    """A row of bits for each text: whether it has an odd number of the windows that belong to a bit.

    Two texts differ in at least as many windows as their rows differ in bits.
    """
    windows, first = labelled_windows(texts)
    bits = np.zeros((len(texts), PARITY_NUMBERS), np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    number = (windows >> np.uint64(6)) % np.uint64(PARITY_NUMBERS)
    np.bitwise_xor.at(bits, (owner, number.astype(np.int64)), np.uint64(1) << (windows & np.uint64(63)))
    return bits


def parity_column(text: Column | str) -> Column:
    """The bits of :func:`window_parity` of a text column."""

    def compute(column: pa.Array) -> pa.Array:
        return _lists((bits.ravel(), np.arange(len(bits) + 1) * PARITY_NUMBERS) for bits in map(window_parity, chunks(column)))

    compute.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "array<bigint>")(text)


def may_be_similar(least: float) -> Column:
    """Whether the windows of ``a`` and ``b``, by number and parity, allow a similarity of ``least``."""
    a, b = F.col("windows_a"), F.col("windows_b")
    differing = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_NUMBERS)), F.lit(0))
    return ((F.least(a, b) >= least * F.greatest(a, b) - 1e-6)
            & (differing <= (a + b) * ((1 - least) / (1 + least)) + 1e-6))


def mixed_keys(members: DataFrame) -> DataFrame:
    """The keys whose members are in several groups, and the number ``n`` of their members."""
    return (members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
            .where("low < high").select("key", "n"))


def pairs_with_shortest(members: DataFrame) -> DataFrame:
    """Pairs of each document and the shortest one that shares a key with it, where their groups differ."""
    shortest = members.groupBy("key").agg(F.min(F.struct("windows", "a", "root")).alias("other"))
    return (members.join(shortest, "key").where("root != other.root")
            .select("a", F.col("other.a").alias("b"), F.col("root").alias("root_a"), F.col("other.root").alias("root_b")).distinct())


def candidate_pairs(members: DataFrame, least: float) -> DataFrame:
    """All pairs ``a`` > ``b`` of documents of different groups that share a key, with their groups.

    Only pairs that can't reach a similarity of ``least`` are left out.
    ``members`` has ``key``, ``a``, ``root``, ``windows`` and ``parity``.  The
    documents of a frequent key are dealt over several tasks.
    """
    parts = F.ceil(F.col("n") / KEY_ROWS)
    members = members.join(mixed_keys(members), "key").withColumn("parts", parts)
    side = lambda end, part: members.select("key", part.alias("part"), *(
        F.col(c).alias(name) for c, name in (("a", end), ("root", f"root_{end}"), ("windows", f"windows_{end}"), ("parity", f"parity_{end}"))))
    left = side("a", F.pmod(F.xxhash64("a"), "parts"))
    right = side("b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    meet = ((left["key"] == right["key"]) & (left["part"] == right["part"])
            & (F.col("a") > F.col("b")) & (F.col("root_a") != F.col("root_b")) & may_be_similar(least))
    return left.join(right, meet).select("a", "b", "root_a", "root_b").distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose texts have an aligned similarity of ``least`` or more.

    Only texts of these pairs are moved between tasks.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts.join(broadcast_if_small(wanted, bound=2 * pairs.count()), "doc_id", "left_semi")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .where(similarity_column("text_a", "text_b", least) >= least).select(*pairs.columns))


def merged(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with each ``root`` replaced by the group that ``joined`` (``node``, ``root``) puts it in."""
    joined = broadcast_if_small(joined.toDF("root", "_into"))
    return (rows.join(joined, "root", "left").withColumn("root", F.coalesce("_into", "root"))
            .select(*rows.columns))


def duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group_id``, the lowest id among its exact and near copies."""
    sketched = checkpointed(docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("k1"),
        F.xxhash64(F.lit(1), F.col("text").isNull(), "text").alias("k2"), sketch_column("text").alias("sketch"))
        .select("doc_id", "k1", "k2", "sketch.*"))
    copies = checkpointed(sketched.groupBy("k1", "k2").agg(
        F.min("doc_id").alias("first"), F.any_value("windows").alias("windows"), F.any_value("keys").alias("keys")))
    keyed = copies.select(F.col("first").alias("a"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    tried = checkpointed(keyed.join(shared, "key").where("a > b").select("a", "b").distinct())

    texts = docs.select("doc_id", "text")
    roots = connected_groups(checkpointed(similar_pairs(tried, texts, least)))
    placed = (copies.join(roots, F.col("first") == F.col("node"), "left")
              .select(F.col("first").alias("a"), F.coalesce("root", "first").alias("root"), "windows", "keys"))
    sampled = placed.select("a", "root", F.explode("keys").alias("key"))
    unsettled = sampled.join(mixed_keys(sampled), "key", "left_semi").select("a").distinct()
    again = checkpointed(placed.drop("keys").join(unsettled, "a").join(texts.withColumnRenamed("doc_id", "a"), "a")
                         .withColumn("parity", parity_column("text")))
    members, texts = checkpointed(by_rarest_windows(again, least)), again.select(F.col("a").alias("doc_id"), "text")
    for pairs_of in (pairs_with_shortest, lambda members: candidate_pairs(members, least)):
        links = similar_pairs(checkpointed(pairs_of(members)), texts, least)
        joined = connected_groups(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        roots, members = merged(roots, joined).union(joined), merged(members, joined)

    groups = (copies.select("k1", "k2", "first").join(roots, F.col("first") == F.col("node"), "left")
              .select("k1", "k2", F.coalesce("root", "first").alias("group_id")))
    return sketched.select("doc_id", "k1", "k2").join(groups, ["k1", "k2"]).select("doc_id", "group_id").distinct()


def drop_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group, the one with the lowest id.

    Where an id has several rows, each counts as a document of its own; among
    equal ids hashes of the text and the row decide.  Rows without an id can't
    be grouped and stay.
    """
    with_id = docs.where(F.col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        gone = duplicate_groups(docs, least).where("doc_id != group_id").select("doc_id")
        return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    numbered = assign_dense_ids(with_id, "_row", ["doc_id", F.xxhash64("text"),
                                                  F.xxhash64(F.to_json(F.struct(*docs.columns)))])
    groups = duplicate_groups(numbered.select(F.col("_row").alias("doc_id"), "text"), least)
    gone = groups.where("doc_id != group_id").select(F.col("doc_id").alias("_row"))
    return numbered.join(gone, "_row", "left_anti").select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))
