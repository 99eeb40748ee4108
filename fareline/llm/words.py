"""Words and word shingles of whole texts as 64-bit hashes, computed over
Arrow string arrays a slice of texts at a time.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.
Hashes depend only on the word, never on the process, so they can be compared
across tasks, runs and machines.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 19

_GENERATOR = np.random.default_rng(20240501)
_CODES = _GENERATOR.integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACES = _GENERATOR.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def release_memory() -> None:
    """Return freed memory to the system, as workers live on between tasks. The
    C library is asked too where it offers that (glibc)."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of the texts with their first row number, each of
    ``slice_bytes`` at most unless one text alone is longer; null becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + slice_bytes, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop
    if len(texts) and ends[-1] > slice_bytes:
        release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and each text's bounds in it."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of non-null texts in order, and where each text's
    words begin among them (one bound more than texts)."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    begins = inside & edge[:-1]
    begins[1:] |= inside[1:] & ~inside[:-1]
    finishes = inside & edge[1:]
    finishes[:-1] |= inside[:-1] & ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(finishes)
    powers, inverses = _base_powers(len(raw))
    sums = np.cumsum(_CODES[raw] * powers, dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    hashes = mix((sums[last] - before) * inverses[first] + (last - first).astype(np.uint64))
    return hashes, np.searchsorted(first, bounds)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of one text's shingles in order; a text of fewer words than a
    shingle is one shingle, a text without words has none."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        total += words[k : k + count] * _PLACES[k]
    return mix(total + np.uint64(min(size, len(words))))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    words, bounds = word_hashes(texts)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        shingles = np.sort(shingle_hashes(words[a:b], size))
        if len(shingles) > 1:
            shingles = shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]
        yield shingles
