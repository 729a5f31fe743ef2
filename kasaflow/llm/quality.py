"""Quality rules: two fixed rules and an isolation forest over rule statistics.

:func:`rule_statistics` counts, over each whole text, the things that quality
rules look at (words, symbols, repeated lines, repeated word windows, letter
case and punctuation).  Two fixed rules reject very short and very repetitive
texts.  For the rest an isolation forest measures how few random splits of
the statistics separate a text from the others; texts that are separated
early are unusual.  Each statistic enters as the distance by which it leaves
the range that good rows usually have, so ordinary variety isolates nothing.
The score from which a text is rejected is calibrated on rows labelled good
(1) or bad (0).

The usual ranges, the forest and the threshold come from all labelled rows.
The rows are dealt over the trees, so each tree grows on a part of them and
every row counts in at least one; every document is scored.

Defined results: NULL and blank texts have no words and fail the fixed rules.
Without labelled rows of both kinds only the fixed rules reject.  Extra
columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.text import WHITE_SPACE, Texts, chunks, find_words, hash_ranges, hash_windows, mix
from kasaflow.session import checkpointed

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

TREES = 200
TREE_ROWS = 256  # that each tree gets at least; few labelled rows go to several trees
TREE_DEPTH = 8
STEPS = 2**16  # of the scores that may become the threshold
RANGE_STEPS = 10**6  # in which the usual ranges are told
MAX_GOOD_REJECTED = 0.01
BAD_SHARE = 0.02  # that all bad rows together weigh in the forest, so that they stay rare in it
USUAL_TAIL = 0.001  # share of good rows on each side of a statistic's usual range

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_IS_UPPER = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_IS_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_IS_MARK = np.isin(np.arange(256), np.frombuffer(b"!?\"'()/:;=@\\^_`{}~+-", np.uint8))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("word_length", "symbols", "dup_lines", "repeat_words", "upper_case", "digits", "marks")
SCHEMA = ("struct<" + ",".join(f"{c}:bigint" for c in COUNTS)
          + ",features:array<float>,score:double>")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    marked = np.zeros(len(keys), bool)
    marked[order[1:][same]] = True
    marked[order[:-1][same]] = True
    return marked


def rule_statistics(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text, and the features (rates) made from them."""
    data, n = texts.data, len(texts)
    words = find_words(texts)
    n_words = words.per_text()
    owner = words.text_of_word()
    in_word = ~WHITE_SPACE[data]
    characters = in_word & ((data & 0xC0) != 0x80)
    word_chars = texts.count(characters)

    windows = hash_windows(hash_ranges(data, words.start, words.end), REPEAT_WINDOW)
    inside = np.flatnonzero(owner[:len(windows)] == owner[REPEAT_WINDOW - 1:]) if len(windows) else []
    covered = np.zeros(len(owner), bool)
    if len(inside):
        twice = inside[_repeats(mix(windows[inside] + owner[inside].astype(np.uint64)))]
        for k in range(REPEAT_WINDOW):
            covered[twice + k] = True
    n_repeat_words = np.bincount(owner[covered], minlength=n)

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.union1d(texts.offsets[:-1][np.diff(texts.offsets) > 0], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_start)],
                          texts.offsets[np.searchsorted(texts.offsets, line_start, side="right")])
    line_text = np.searchsorted(texts.offsets, line_start, side="right") - 1
    words_before = np.concatenate(([0], np.cumsum(in_word, dtype=np.int64)))
    used = words_before[line_end] > words_before[line_start]
    line_text = line_text[used]
    lines = mix(hash_ranges(data, line_start[used], line_end[used]) + line_text.astype(np.uint64))
    n_lines = np.bincount(line_text, minlength=n)
    _, firsts = np.unique(lines, return_index=True)
    n_dup_lines = n_lines - np.bincount(line_text[firsts], minlength=n)

    n_symbols = texts.count(_IS_SYMBOL[data])
    counts = dict(zip(COUNTS, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)))
    per_char, per_word = np.maximum(word_chars, 1), np.maximum(n_words, 1)
    features = np.stack([
        word_chars / per_word, n_symbols / per_char, n_dup_lines / np.maximum(n_lines, 1),
        n_repeat_words / per_word, texts.count(_IS_UPPER[data]) / per_char,
        texts.count(_IS_DIGIT[data]) / per_char, texts.count(_IS_MARK[data]) / per_char,
    ], axis=1).astype(np.float32)
    return counts, features


@dataclass
class IsolationForest:
    """Random trees in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Every path is followed to the full depth; below a node that is no longer
    split all leaves hold that node's path length.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    depth: int
    usual: float

    @staticmethod
    def expected_path(n: np.ndarray | float) -> np.ndarray:
        """Mean depth of an unsuccessful search in a random tree over ``n`` rows."""
        n = np.asarray(n, float)
        more = np.maximum(n, 2)
        return np.where(n < 2, 0.0, 2 * (np.log(more - 1) + np.euler_gamma) - 2 * (more - 1) / more)

    @classmethod
    def unsplit(cls, rows_per_tree: float, trees: int, depth: int = TREE_DEPTH) -> IsolationForest:
        """Trees that have no split yet."""
        inner, leaves = 2 ** depth - 1, 2 ** depth
        return cls(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                   np.zeros((trees, leaves), np.float32), depth, max(float(cls.expected_path(rows_per_tree)), 1e-9))

    def node(self, rows: np.ndarray, tree: np.ndarray, level: int) -> np.ndarray:
        """The node of ``level`` that each row reaches in its ``tree``."""
        node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(level):
            node = 2 * node + 1 + (rows[every, self.feature[tree, node]] >= self.split[tree, node])
        return node

    def grow(self, level: int, tree: np.ndarray, node: np.ndarray, low: np.ndarray, high: np.ndarray,
             weight: np.ndarray, rng: np.random.Generator) -> bool:
        """Splits the nodes of ``level`` at random, or ends the tree there; whether any was split.

        ``low`` and ``high`` are the ends of each feature among a node's rows.
        """
        if level:  # rows pass on below a node where the tree has ended
            open_ = np.isfinite(self.split[tree, (node - 1) // 2])
            tree, node, low, high, weight = (x[open_] for x in (tree, node, low, high, weight))
        varied = high > low
        feature = np.where(varied, rng.random(varied.shape), -1).argmax(axis=1)
        every = np.arange(len(node))
        low, high = low[every, feature], high[every, feature]
        at = (low + rng.random(len(node)) * (high - low)).astype(np.float32)
        at = np.where(at > low, at, high)  # both sides get rows
        split = varied.any(axis=1) & (weight >= 2) & (level < self.depth)
        self.feature[tree[split], node[split]] = feature[split]
        self.split[tree[split], node[split]] = at[split]
        width = 2 ** (self.depth - level)
        leaf = (node[~split] - (2 ** level - 1))[:, None] * width + np.arange(width)
        self.path[tree[~split][:, None], leaf] = (level + self.expected_path(weight[~split]))[:, None]
        return bool(split.any())

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Per row a value in (0, 1]: the nearer to 1, the fewer splits isolate it."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] >= split[node])
            total += path[node - (2 ** self.depth - 1)]
        return 2 ** (-total / len(self.path) / self.usual)


@dataclass
class QualityModel:
    """The usual range of each feature, a forest over the distances beyond it,
    and the score above which a text is rejected."""

    low: np.ndarray
    high: np.ndarray
    forest: IsolationForest | None = None
    threshold: float = 1.0

    def beyond(self, features: np.ndarray) -> np.ndarray:
        """How far each feature lies outside its usual range, in widths of it."""
        outside = np.maximum(features - self.high, 0) + np.maximum(self.low - features, 0)
        return (outside / np.maximum(self.high - self.low, 1e-6)).astype(np.float32)

    def score(self, features: np.ndarray) -> np.ndarray:
        return self.forest.score(self.beyond(features))


def statistics_column(text: Column | str, model: QualityModel | None = None) -> Column:
    """Counts, features and (with a fitted model) anomaly score of a text column."""

    def measure(column: pa.Array) -> pa.Array:
        counts, features, scores = {c: [] for c in COUNTS}, [], []
        for texts in chunks(column):
            part, rates = rule_statistics(texts)
            for c in COUNTS:
                counts[c].append(part[c])
            features.append(rates)
            scores.append(model.score(rates) if model else np.zeros(len(texts)))
        joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        flat = joined([f.ravel() for f in features], np.float32)
        every = pa.array(np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32))
        return pa.StructArray.from_arrays(
            [*(pa.array(joined(counts[c], np.int64)) for c in COUNTS),
             pa.ListArray.from_arrays(every, pa.array(flat)), pa.array(joined(scores, np.float64))],
            names=[*COUNTS, "features", "score"])

    measure.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, SCHEMA)(text)


def fails_fixed_rules(s: str) -> Column:
    """Too few words, or too large a share of them in repeated word windows."""
    return ((F.col(f"{s}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{s}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{s}.n_words")))


def _rows(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def score_column(features: Column | str, model: QualityModel) -> Column:
    """The anomaly score of a column of features."""

    def compute(column: pa.Array) -> pa.Array:
        return pa.array(model.score(_rows(column)).astype(np.float64))

    compute.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "double")(features)


def beyond_column(features: Column | str, model: QualityModel) -> Column:
    """How far a column of features lies outside the usual ranges."""

    def compute(column: pa.Array) -> pa.Array:
        flat = model.beyond(_rows(column)).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32)), pa.array(flat))

    compute.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "array<float>")(features)


def node_column(beyond: Column | str, tree: Column | str, forest: IsolationForest, level: int) -> Column:
    """The node of ``level`` that each row reaches in its tree."""

    def compute(column: pa.Array, trees: pa.Array) -> pa.Array:
        return pa.array(forest.node(_rows(column), trees.to_numpy(), level))

    compute.__annotations__ = {"column": pa.Array, "trees": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "bigint")(beyond, tree)


def grow_forest(rows: DataFrame, model: QualityModel, good: int, bad: int, seed: int = 7) -> IsolationForest:
    """An isolation forest over all ``rows`` (``doc_id``, ``features``, ``quality``), ``good`` and ``bad`` in number.

    All trees grow by one level at a time.  Only the ends of the features in each node come to the driver.
    """
    trees_of = {q: min(TREES, -(-TREES * TREE_ROWS // n)) for q, n in ((1, good), (0, bad))}
    first = F.pmod(F.xxhash64("doc_id", "features"), F.lit(TREES))
    several = F.sequence(first, first + F.when(F.col("quality") == 1, trees_of[1]).otherwise(trees_of[0]) - 1)
    dealt = checkpointed(rows.select("quality", beyond_column("features", model).alias("beyond"), F.explode(several).alias("tree"))
                         .withColumn("tree", F.pmod("tree", F.lit(TREES))))
    good_rows = good * trees_of[1]
    bad_weight = min(1.0, BAD_SHARE * good_rows / (bad * trees_of[0]))
    forest = IsolationForest.unsplit((good_rows + bad_weight * bad * trees_of[0]) / TREES, TREES)
    rng = np.random.default_rng(seed)
    ends = [f(F.col("beyond")[i]).alias(f"{f.__name__}_{i}") for f in (F.min, F.max) for i in range(len(FEATURES))]
    for level in range(forest.depth + 1):
        nodes = (dealt.withColumn("node", node_column("beyond", "tree", forest, level)).groupBy("tree", "node")
                 .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"), *ends)
                 .toArrow().sort_by([("tree", "ascending"), ("node", "ascending")]))
        tree, node, n_good, n_bad, *found = (c.to_numpy() for c in nodes.columns)
        low, high = np.split(np.stack(found, axis=1), 2, axis=1)
        if not forest.grow(level, tree, node, low, high, n_good + bad_weight * n_bad, rng):
            break
    return forest


def usual_ranges(good: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest usual value of each feature."""
    values = good.select(F.posexplode("features").alias("feature", "value"))
    counted = values.groupBy("feature", F.floor(F.col("value") * RANGE_STEPS).alias("step")).count()
    ends = (counted.groupBy("feature").agg(F.percentile("step", [USUAL_TAIL, 1 - USUAL_TAIL], F.col("count")).alias("ends"))
            .orderBy("feature").collect())
    low, high = np.array([r["ends"] for r in ends]).T
    return low / RANGE_STEPS, (high + 1) / RANGE_STEPS


def calibrate(good: np.ndarray, bad: np.ndarray, max_good_rejected: float) -> float:
    """The score above which most bad rows lie while few good rows do.

    ``good`` and ``bad`` count the rows whose score ends in each step from 0 to 1.
    """
    good_above, bad_above = (n.sum() - np.cumsum(n) for n in (good, bad))
    caught = np.where(good_above <= max_good_rejected * good.sum(), bad_above, 0)
    return float(np.flatnonzero(caught == caught.max())[-1] / STEPS) if caught.any() else 1.0


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      max_good_rejected: float = MAX_GOOD_REJECTED) -> QualityModel | None:
    """Fits the forest and its threshold on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Rows that
    already fail the fixed rules are left out, as the forest never judges them.
    Without good and bad rows there is no model.
    """
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    rows = checkpointed(docs.select("doc_id", statistics_column("text").alias("s")).where(~fails_fixed_rules("s"))
                        .select("doc_id", "s.features").join(labels, "doc_id"))
    count = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(count) < 2:
        return None
    model = QualityModel(*usual_ranges(rows.where("quality = 1")))
    model.forest = grow_forest(rows, model, count[1], count[0])
    steps = np.zeros((2, STEPS + 1), np.int64)
    scored = rows.select("quality", F.ceil(score_column("features", model) * STEPS).alias("step"))
    for r in scored.groupBy("quality", "step").count().collect():
        steps[r["quality"], r["step"]] = r["count"]
    model.threshold = calibrate(steps[1], steps[0], max_good_rejected)
    return model


def judge_quality(docs: DataFrame, model: QualityModel | None, name: str = "quality") -> DataFrame:
    """``docs`` plus ``name``: the counts, ``score``, ``base_failed`` and ``kept``."""
    s = "_measured"
    failed = fails_fixed_rules(s)
    return (docs.withColumn(s, statistics_column("text", model))
            .withColumn(name, F.struct(
                *(F.col(f"{s}.{c}").alias(c) for c in COUNTS), F.col(f"{s}.score").alias("score"),
                failed.alias("base_failed"),
                (~failed & (F.col(f"{s}.score") <= F.lit(model.threshold if model else 1.0))).alias("kept")))
            .drop(s))
