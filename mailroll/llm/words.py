"""Words and word shingles of whole text columns as numpy arrays.

Helpers for Arrow-batched operators: they see a column of texts as one byte
buffer, so a word costs a few vectorised steps instead of a Python object.
Upper-case A-Z counts as lower case; other letters keep their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Bytes hashed at once; bounds the temporary arrays however long a text is.
HASHED_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 0x20
_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]], ends - ends[0]


@dataclass
class Words:
    """The words of a column of texts: 64-bit hashes, byte spans, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts: text i has words first[i]:first[i + 1]


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Splits every text at runs of ``separators`` (a flag per byte value)."""
    inside = ~separators[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    del before, after, inside
    return Words(_hash_words(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + HASHED_BYTES)))
        lengths = ends[low:high] - starts[low:high]
        firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
        letters = _LOWER[data[place + np.repeat(starts[low:high], lengths)]] + np.uint64(1)
        hashes[low:high] = np.add.reduceat(letters * powers[place], firsts)
        low = high
    return mix(hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first run.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(int(first[-1])) - np.repeat(first[:-1] - words.first[:-1], runs)
    short = np.repeat(counts < size, runs)
    last = np.repeat(words.first[1:], runs)
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        there = at + i < last if short.any() else None
        word = words.hashes[np.minimum(at + i, len(words.hashes) - 1)] if len(at) else out
        factor = np.uint64(pow(_STEP, i + 1, 1 << 64))
        out += word * factor if there is None else np.where(there, word * factor, np.uint64(0))
    return mix(out), first


def text_pieces(batch: pa.RecordBatch, limit: int = 1 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``limit`` bytes of text (or of another column), one row at least."""
    ends = np.cumsum([0 if n is None else n for n in pc.binary_length(batch[column]).to_pylist()])
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end
