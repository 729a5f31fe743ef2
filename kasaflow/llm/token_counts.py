"""Token counts of whole texts under a byte-pair vocabulary.

A text is split into words as the tokenizer file says; the tokens of a word
never depend on its neighbours, so a task counts each different word once.  The
words of a batch lie in one ragged numpy array.  In each round every word
finds its pair of lowest rank and all words merge theirs at once; a word with
no pair left is done, and its surviving symbols are its tokens.

Defined results: NULL and empty texts have no tokens.  Special tokens are
counted where their strings stand in a text, as the ``tokenizers`` library
does by default; none are added.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Different words remembered by a task; beyond it the memory starts anew.
KNOWN_WORDS = 1_000_000

#: Texts with such characters take the library's own normaliser and splitter.
_UNUSUAL = re.compile("[^\\x00-\\x1b\\x20-\\x84\\x86-\\x9f\\xa1-\\u024f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + other.index(b)) for b in range(256)]


class TokenCounter:
    """Counts the tokens of texts under the byte-pair model of a tokenizer file."""

    def __init__(self, description: str):
        """``description``: the JSON text of the tokenizer file."""
        spec = json.loads(description)
        model, vocab = spec["model"], spec["model"]["vocab"]
        if model["type"] != "BPE":
            raise ValueError(f"a BPE model is needed, not {model['type']}")
        suffix = model.get("end_of_word_suffix") or ""
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.library = Tokenizer.from_str(description)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.lower, self.pattern = self._simple_split(spec)
        self.known: dict[str, int] = {}

    @staticmethod
    def _simple_split(spec: dict) -> tuple[bool, regex.Pattern | None]:
        """The word pattern, where words are all matches of one and white space never counts."""
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
                and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                and (splits[0]["behavior"], splits[0]["invert"]) == ("Removed", True)
                and not splits[1]["add_prefix_space"]):
            return True, regex.compile(splits[0]["pattern"]["Regex"])
        return False, None

    def words(self, text: str) -> list[str]:
        """Pieces of a text without special tokens, to be counted each by itself."""
        if self.pattern and not _UNUSUAL.search(text):
            return text.lower().split()  # composed letters only: NFC changes nothing
        if self.library.normalizer:
            text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def learn(self, pieces: set[str]) -> None:
        """Counts the pieces not yet known."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(pieces.difference(self.known))
        words = [self.pattern.findall(p) for p in new] if self.pattern else [[p] for p in new]
        tokens = self.count_words([w for found in words for w in found])
        before = np.concatenate(([0], np.cumsum(tokens)))
        end = np.cumsum([len(found) for found in words], dtype=np.int64)
        self.known.update(zip(new, np.diff(before[np.concatenate(([0], end))]).tolist()))

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, by merging all words in step."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(raw)), sizes)
        tokens = np.zeros(len(raw), np.int64)
        none = len(self.pairs)  # the rank of two symbols that never merge
        rank = np.full(len(symbols), none)
        changed = np.flatnonzero(owner[1:] == owner[:-1])
        while len(symbols):
            pair = symbols[changed] * self.size + symbols[changed + 1]
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            rank[changed] = np.where(self.pairs[at] == pair, self.rank[at], none)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(rank, first)
            per_word = np.diff(np.append(first, len(symbols)))
            done = lowest == none
            tokens[owner[first[done]]] = per_word[done]
            merge = (rank == np.repeat(lowest, per_word)) & (rank < none)
            if (merge[1:] & merge[:-1]).any():
                # Of overlapping equal pairs (a run such as "aaa") every second one merges.
                places = np.arange(len(merge))
                merge &= (places - np.maximum.accumulate(np.where(merge, -1, places))) % 2 == 1
            symbols[merge] = self.merged[rank[merge]]
            keep = ~np.repeat(done, per_word)
            keep[1:] &= ~merge[:-1]
            symbols, owner, rank, merge = symbols[keep], owner[keep], rank[keep], merge[keep]
            touched = merge.copy()
            touched[:-1] |= merge[1:]
            inside = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
            rank[touched] = none
            changed = np.flatnonzero(touched & inside)
        return tokens

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        split, specials = [], []
        for text in texts:
            text = text or ""
            found = self.special.findall(text) if self.special and "<" in text else []
            parts = self.special.split(text) if found else [text]
            specials.append(len(found))
            split.append([w for p in parts for w in self.words(p)] if found else self.words(text))
        self.learn({w for words in split for w in words})
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(specials, split)]


def token_count(spark: SparkSession, text: str, tokenizer_file: str, batch: int = 500) -> Column:
    """The number of tokens of column ``text``.

    The tokenizer file is read once, by the caller's process, and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    made: list[TokenCounter] = []

    def count(column: pa.Array) -> pa.Array:
        if not made:
            made.append(TokenCounter(shared.value))
        out: list[int] = []
        for i in range(0, len(column), batch):
            out += made[0].count(column.slice(i, batch).to_pylist())
        return pa.array(out, pa.int64())

    count.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.coalesce(F.arrow_udf(count, "bigint")(text), F.lit(0))
