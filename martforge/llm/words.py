"""Word arrays: vectorised splitting and hashing of Arrow text columns.

Tasks handle a slice of documents at once as NumPy arrays over the UTF-8 bytes:
one entry per word, with its document, its position and a 64-bit hash. Work on
bytes equals work on characters here, because every separator and every letter
that changes case is ASCII. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the arrays of a task (about 60 bytes per text byte).
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words between ASCII white space (space and U+0009 to U+000D).
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
#: Words of ASCII letters, digits and all characters beyond ASCII.
LETTERED = np.zeros(256, bool)
LETTERED[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, np.uint64(base & (2**64 - 1)))
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(SLICE_BYTES, int(_BASE))
_INVERSE = _powers(SLICE_BYTES, pow(int(_BASE), -1, 2**64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; longer ones are made for a longer text only."""
    if n <= len(_POWER):
        return _POWER, _INVERSE
    return _powers(n, int(_BASE)), _powers(n, pow(int(_BASE), -1, 2**64))


@dataclass
class Words:
    """The words of consecutive documents; ``first[d] : first[d + 1]`` are those of document d."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words of each document."""
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column whose bytes stay under ``limit`` (single longer texts alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, to
        at = to


def split_words(texts: pa.Array, kind: np.ndarray, lower: bool) -> Words:
    """Split and hash the words of a slice of documents.

    ``kind`` marks the bytes that belong to words (``SPACED`` or ``LETTERED``);
    ``lower`` turns A-Z into a-z first.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    lengths = np.diff(offsets)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    data = np.insert(raw, offsets[1:] - offsets[0], 32)  # a space ends each document
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = kind[data]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(data, start, end, hashes, np.searchsorted(start, begins))


_PLACES = mix(np.arange(1, 65, dtype=np.uint64) * _BASE) | np.uint64(1)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words, across documents; shorter input gives none."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    size = len(hashes) - n + 1
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total += hashes[i : i + size] * _PLACES[i]
    return mix(total)


def window_starts(words: Words, n: int) -> np.ndarray:
    """The first words of all windows of ``n`` words that lie within one document."""
    at = np.arange(len(words.hash))
    return at[at + n <= np.repeat(words.first[1:], words.counts)]
