"""Vectorised word hashing over Arrow string columns.

A word is a longest run of bytes other than space and the control characters tab to carriage
return. Hashes depend only on the word's bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 64
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256).astype(np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return body[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and the number of words before each text."""
    inside = ~SPACES[body]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(body))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(body: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``lower`` treats A-Z as a-z."""
    codes = _LOWER_CODES if lower else _CODES
    lengths = ends - starts
    out = lengths.astype(np.uint64)
    rest = np.flatnonzero(lengths <= _LONG_WORD)
    for k in range(_LONG_WORD):
        rest = rest[lengths[rest] > k]
        if not len(rest):
            break
        out[rest] = out[rest] * _FACTOR + codes[body[starts[rest] + k]]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = body[starts[i]:ends[i]].tobytes()
        out[i] = xxhash.xxh3_64_intdigest(word.lower() if lower else word)
    return mix(out)


def hash_runs(hashes: np.ndarray, length: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every ``length`` consecutive words, by doubling; starts run to the last full run."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    power, done = np.uint64(factor), 0
    block, size = hashes, 1
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                total = total * power + block[done:done + len(total)]
                done += size
            if done == length:
                return mix(total)
            block = block[:-size] * power + block[size:]
            power, size = power * power, size * 2


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one longer text."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    yield batch.slice(start)
