"""Texts of an Arrow batch as flat NumPy arrays, so that per-word and per-byte work is vectorised.

A batch is cut into pieces of about ``PIECE_BYTES`` of text, each of whole documents, which keeps
the arrays derived from it small however many rows a batch has. A single longer text makes a piece
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

#: Byte values with A-Z mapped to a-z, and those that separate words (space and 0x09 to 0x0D).
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Random odd-free 64-bit value of each byte, and the base of the polynomial over them.
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in a row, and where each text starts (one more entry than texts).

    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES, rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``rows`` whole rows with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(group)], strict=True):
        for first in range(start, end, rows):
            yield batch.slice(first, min(rows, end - first))


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (longest run without white space), and each text's first word number.

    ``data`` and ``at`` are as ``flat_bytes`` returns them; words never cross texts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    values = _BYTE_VALUES[data] * powers(_BASE, int(place.max()) + 1)[place]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts)), first


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of every text as sorted hashes, and where each text's start.

    A text with fewer words has its whole word sequence as its only shingle, one without words none.
    """
    counts = np.diff(first)
    multipliers = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        joined[:len(words) - k] += mix(words[k:] + np.uint64(k)) * multipliers[k]
    joined = mix(joined)
    sets = []
    for start, count in zip(first[:-1].tolist(), counts.tolist(), strict=True):
        if count >= size:
            own = np.sort(joined[start:start + count - size + 1])
            sets.append(own[np.flatnonzero(np.r_[True, own[1:] != own[:-1]])])
        elif count:
            short = (mix(words[start:start + count] + np.arange(count, dtype=np.uint64)) * multipliers[:count]).sum()
            sets.append(mix(np.array([short ^ np.uint64(count)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets) if sets else joined, np.r_[0, np.cumsum([len(x) for x in sets])].astype(np.int64)
