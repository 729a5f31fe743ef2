"""Benchmark decontamination with a generalised suffix automaton.

The items of a benchmark are normalised to words and their word sequences
join one suffix automaton.  Streaming a document's words through it gives, at
every word, the longest run of words ending there that some item contains.
Where that run reaches the window length (or covers a whole shorter item),
the words of the window are hit.

Words: ASCII letters in lower case, digits and everything beyond ASCII; all
other ASCII characters separate words.

The benchmark is small next to the documents and is sent to every task; more
than ``MAX_BENCHMARK_WORDS`` words raise an error instead.

Defined results: NULL texts have no words.  Items without a word match
nothing; repeated items count once per id; an item without an id marks words
but is not listed.  Extra columns pass through.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.columns import free_name
from kasaflow.llm.text import Texts, chunks, find_words, hash_ranges

WINDOW_WORDS = 10
MAX_BENCHMARK_WORDS = 20_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
#: Every byte with A-Z in lower case.
LOWER = np.where(_UPPER, _BYTES + 0x20, _BYTES).astype(np.uint8)
#: True for ASCII bytes other than letters and digits.
NOT_IN_WORD = ~((_BYTES >= 0x80) | ((LOWER >= 0x61) & (LOWER <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)))


def normalised(texts: Texts):
    """The words of the texts and a hash of each in lower case."""
    words = find_words(texts, NOT_IN_WORD)
    return words, hash_ranges(LOWER[texts.data], words.start, words.end)


@dataclass
class SuffixAutomaton:
    """All word sequences contained in any item, as states with word transitions."""

    step: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, p: int, word: int) -> int:
        """The state for exactly ``p``'s longest sequence plus ``word``."""
        q = self.step[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        twin = self._state(self.length[p] + 1, dict(self.step[q]), self.link[q])
        self.link[q] = twin
        while p >= 0 and self.step[p].get(word) == q:
            self.step[p][word] = twin
            p = self.link[p]
        return twin

    def extend(self, last: int, word: int) -> int:
        """Adds ``word`` behind the item prefix of state ``last``; its new state."""
        if word in self.step[last]:
            return self._split(last, word)
        new, p = self._state(self.length[last] + 1, {}, 0), last
        while p >= 0 and word not in self.step[p]:
            self.step[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word)
        return new


class BenchmarkIndex:
    """The automaton of a benchmark with the items that own each window."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int = WINDOW_WORDS):
        """``items``: id and word hashes of each item; items without a word are skipped."""
        items = [(i, w) for i, w in items if len(w)]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in items)]))
        coded = [(i, np.searchsorted(self.vocabulary, w).tolist()) for i, w in items]
        self.shortest = min([window, *(len(w) for _, w in coded)])
        self.automaton = a = SuffixAutomaton()
        for _, words in coded:
            state = 0
            for word in words:
                state = a.extend(state, word)
        owners: dict[tuple[int, int], set] = defaultdict(set)
        for item, words in coded:
            size = min(window, len(words))
            state = matched = 0
            for word in words:
                state, matched = self._move(state, matched, word)
                if matched >= size:
                    owners[self._holder(state, size), size].add(item)
        #: Per state, the windows (length, ids) that are suffixes of its sequences.
        self.windows: dict[int, list[tuple[int, list]]] = defaultdict(list)
        for (state, size), ids in owners.items():
            self.windows[state].append((size, sorted(x for x in ids if x is not None)))
        #: Per state, itself or the nearest suffix state that has windows (0: none).
        self.nearest = [0] * len(a.length)
        for state in sorted(range(1, len(a.length)), key=a.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[a.link[state]]

    def _move(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """The longest match that ends with ``word``."""
        step, link, length = self.automaton.step, self.automaton.link, self.automaton.length
        while state and word not in step[state]:
            state = link[state]
            matched = length[state]
        if word in step[state]:
            return step[state][word], matched + 1
        return 0, 0

    def _holder(self, state: int, size: int) -> int:
        """The suffix state whose sequences include the last ``size`` words."""
        link, length = self.automaton.link, self.automaton.length
        while length[link[state]] >= size:
            state = link[state]
        return state

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Hit ranges of ``words`` (vocabulary positions) and the ids of the items found."""
        link, state, matched = self.automaton.link, 0, 0
        hits, found = [], set()
        for at, word in enumerate(words, 1):
            state, matched = self._move(state, matched, word)
            holder = self.nearest[state]
            while holder:
                for size, ids in self.windows[holder]:
                    if size <= matched:
                        hits.append((at - size, at))
                        found.update(ids)
                holder = self.nearest[link[holder]]
        return hits, found

    def known_runs(self, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of benchmark words within one text that are long enough for a window."""
        if not len(self.vocabulary) or not len(hashes):
            none = np.zeros(0, np.int64)
            return none, none, none
        code = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[code] == hashes
        new_text = np.concatenate(([True], owner[1:] != owner[:-1]))
        start = np.flatnonzero(known & (new_text | ~np.concatenate(([False], known[:-1]))))
        end = np.flatnonzero(known & np.concatenate((new_text[1:] | ~known[1:], [True]))) + 1
        long = end - start >= self.shortest
        return code, start[long], end[long]


def index_benchmark(benchmark: DataFrame, window: int = WINDOW_WORDS,
                    max_words: int = MAX_BENCHMARK_WORDS) -> BenchmarkIndex:
    """Builds the index of ``benchmark`` (``item_id``, ``text``)."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > 12 * max_words:
        raise ValueError(f"the benchmark has {size} bytes, more than fit an index of {max_words} words")
    rows = benchmark.select("item_id", "text").toArrow()
    texts, at = rows["text"].combine_chunks(), 0
    items, ids = [], rows["item_id"].to_pylist()
    for part in chunks(texts):
        words, hashes = normalised(part)
        items += [(ids[at + i], hashes[words.first[i]:words.first[i + 1]]) for i in range(len(part))]
        at += len(part)
    return BenchmarkIndex(sorted(items, key=lambda x: (x[0] is None, x[0] or 0, x[1].tobytes())), window)


MATCHES = "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,clean_text:string>"


def match_texts(texts: Texts, index: BenchmarkIndex, cut: bool) -> tuple[np.ndarray, np.ndarray, list, list]:
    """Per text: words, hit words, item ids, and (with ``cut``) the text without hit spans."""
    words, hashes = normalised(texts)
    owner = words.text_of_word()
    code, starts, ends = index.known_runs(hashes, owner)
    change = np.zeros(len(owner) + 1, np.int64)
    items: list = [[] for _ in range(len(texts))]
    for start, end in zip(starts.tolist(), ends.tolist()):
        hits, found = index.scan(code[start:end].tolist())
        for a, b in hits:
            change[start + a] += 1
            change[start + b] -= 1
        if found:
            text = owner[start]
            items[text] = sorted({*items[text], *found})
    hit = np.cumsum(change[:-1]) > 0
    n_hit = np.bincount(owner[hit], minlength=len(texts))
    clean: list = [None] * len(texts)
    if cut:
        for i in np.flatnonzero(n_hit):
            first, last = words.first[i], words.first[i + 1]
            edge = np.flatnonzero(np.diff(np.concatenate(([0], hit[first:last].astype(np.int8), [0]))))
            at, kept = texts.offsets[i], []
            for a, b in edge.reshape(-1, 2) + first:
                kept.append(texts.data[at:words.start[a]].tobytes())
                at = words.end[b - 1]
            kept.append(texts.data[at:texts.offsets[i + 1]].tobytes())
            clean[i] = b"".join(kept).decode()
    return words.per_text(), n_hit, items, clean


def match_column(text: str, docs: DataFrame, index: BenchmarkIndex, cut: bool = False) -> Column:
    """Words, hit words and matching item ids of each text of ``docs``.

    With ``cut``, ``clean_text`` of a text with hits is the text without its
    hit spans, each from its first to its last word; otherwise it is NULL.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def match(column: pa.Array) -> pa.Array:
        parts = [match_texts(t, shared.value, cut) for t in chunks(column)]
        counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]), pa.int64()) for k in (0, 1)]
        items, clean = ([x for p in parts for x in p[k]] for k in (2, 3))
        return pa.StructArray.from_arrays(
            [*counts, pa.array(items, pa.list_(pa.int64())), pa.array(clean, pa.string())],
            names=["n_words", "n_hit", "items", "clean_text"])

    match.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(match, MATCHES)(text)


def find_benchmark_text(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """``docs`` plus ``matches`` (``_matches`` if taken): ``n_words``, ``n_hit`` and the sorted ``items`` found."""
    return docs.withColumn(free_name(docs, "matches"), match_column("text", docs, index).dropFields("clean_text"))


def remove_benchmark_text(docs: DataFrame, index: BenchmarkIndex, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Spans of hit words are cut out of their text (``n_chars``, where present,
    follows); a text with more than ``max_coverage`` of its words hit goes.
    """
    m = F.col("_matches")
    out = (docs.withColumn("_matches", match_column("text", docs, index, cut=True))
           .where(m["n_hit"] <= max_coverage * m["n_words"])
           .withColumn("text", F.coalesce(m["clean_text"], F.col("text"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(m["n_hit"] > 0, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.drop("_matches")
