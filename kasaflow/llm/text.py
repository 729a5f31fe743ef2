"""Words of a batch of texts as numpy arrays over the UTF-8 bytes.

A batch is cut into chunks of bounded bytes (one text is never cut), and the
words of a chunk are found and hashed for all its texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 400_000

_BYTES = np.arange(256)
#: True for the bytes that end a word split at ASCII white space.
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result (one result per input)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """The bytes of some texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        before = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return before[self.offsets[1:]] - before[self.offsets[:-1]]


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in order, some at a time; NULL is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, side="right")) - 1)
        yield Texts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


@dataclass
class Words:
    """Words of some texts: byte ranges in ``Texts.data``, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text())


def find_words(texts: Texts, ends_word: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that ``ends_word`` does not mark, within each text."""
    n = len(texts.data)
    gap = ends_word[texts.data]
    before = np.ones(n + 1, bool)
    before[1:] = gap
    before[texts.offsets] = True  # a text's first byte follows a gap
    after = np.ones(n + 1, bool)
    after[:n] = gap
    after[texts.offsets] = True
    start = np.flatnonzero(~gap & before[:n])
    end = np.flatnonzero(~gap & after[1:]) + 1
    return Words(start, end, np.searchsorted(start, texts.offsets))


_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the factor and of its inverse; short tables are kept."""
    if len(_POWERS["up"]) >= n:
        return _POWERS["up"][:n], _POWERS["down"][:n]
    made = {}
    for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        made[name] = np.cumprod(steps, dtype=np.uint64)
    if n <= 2 * CHUNK_BYTES:
        _POWERS.update(made)
    return made["up"], made["down"]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes anywhere."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` consecutive word hashes (over text borders too)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_FACTOR) + words[k:k + n]
    return mix(out)
