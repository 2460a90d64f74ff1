"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than blanks (``\\x20`` and ``\\x09-\\x0D``).
Every word of a batch gets a 64-bit polynomial hash from one prefix sum over the
bytes, so Python code runs only for the few very long words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG = 64

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C17
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` positions."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES) + 1
        inverse = pow(_BASE, -1, 2**64)
        made = []
        for b in (_BASE, inverse):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def text_pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``limit`` text bytes; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text bytes in a row, and the offsets of each text; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; ``blank`` marks the byte values that no word holds."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~blank[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | first)), np.flatnonzero(inside[:-1] & (~inside[1:] | first))


def bytes_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hash of each span of bytes; ``fold_case`` takes ASCII capitals as small letters."""
    up, down = _base_powers(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _VALUES)[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts > LONG).tolist():
        span = raw[starts[i] : ends[i]].tobytes()
        hashes[i] = _digest(span.lower() if fold_case else span)
    return hashes


def _digest(span: bytes) -> int:
    """Hash of a long span; sums of powers are too regular for long patterns of two letters."""
    return int.from_bytes(hashlib.blake2b(span, digest_size=8).digest(), "little")


def word_hashes(raw: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text where its words begin in that array."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(raw, offsets)
    return bytes_hashes(raw, starts, ends, fold_case), np.searchsorted(starts, offsets)


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of code points."""
    up, down = _base_powers(len(points) + 1)
    sums = np.zeros(len(points) + 1, np.uint64)
    # code points spread over 64 bits; the odd factor keeps different ones different
    values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    np.cumsum((values ^ (values >> np.uint64(31))) * up[: len(points)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG).tolist():
        hashes[i] = _digest(points[starts[i] : ends[i]].astype(np.uint32).tobytes())
    return hashes


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of one text.

    A text with fewer words gives its whole sequence as one shingle, and a text
    without words gives none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    out = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[i : len(words) - width + 1 + i]
    return np.unique(mix(out + np.uint64(width)))
