"""Hash the words of many texts at once, straight from Arrow's UTF-8 bytes.

Words are runs of bytes other than ASCII white space (space and 0x09-0x0D),
with A-Z lower-cased. UTF-8 never uses those byte values inside a longer
character, so cutting bytes cuts characters correctly. A null text has no
words.

A word's hash is a polynomial over per-byte random values, modulo 2^64, read
off a running sum, so a whole batch takes a handful of array passes.
Different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so powers can be divided out again
_CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per-byte values (A-Z as a-z) and which bytes are white space."""
    codes = np.arange(256, dtype=np.uint64)
    upper = (codes >= 65) & (codes <= 90)
    values = mix(np.where(upper, codes + np.uint64(32), codes) + np.uint64(1))
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return values, space


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, 0 to n - 1."""
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    out = []
    for base in (_MULTIPLIER, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow text array and each text's start (n + 1 offsets); nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about a MB (one text at least), so that work arrays stay small."""
    ends = text_bytes(texts)[1][1:]
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + _CHUNK_BYTES, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's first byte and end, and each text's first word (n + 1 offsets)."""
    if not len(data):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(len(starts), dtype=np.int64)
    inside = ~_tables()[1][data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    # A text's edge also ends a word.
    edges = starts[(starts > 0) & (starts < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, starts)


def hash_spans(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes; the spans are in order and don't overlap."""
    out = np.empty(len(first), dtype=np.uint64)
    at = 0
    while at < len(first):
        # As many spans as fit the chunk, one at least.
        low = first[at]
        upto = max(at + 1, int(np.searchsorted(end, low + _CHUNK_BYTES, side="right")))
        size = int(end[upto - 1] - low)
        up, down = _powers(max(_CHUNK_BYTES, 1 << (size - 1).bit_length()) + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_tables()[0][data[low : low + size]] * up[:size], out=sums[1:])
        a, b = first[at:upto] - low, end[at:upto] - low
        out[at:upto] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        at = upto
    return out


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and each text's first word (n + 1 offsets)."""
    data, starts = text_bytes(texts)
    first, end, offsets = word_spans(data, starts)
    return hash_spans(data, first, end), offsets


def hash_shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `size` words, and each text's first run (n + 1 offsets).

    A text of fewer words has one run, all of them; a text without words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    where = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], runs)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(where), dtype=np.uint64)
    for k in range(size):
        total += padded[k : len(padded) - size + k][where] * weights[k]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[offsets[text] : offsets[text + 1]]
        total[out_offsets[text]] = (own * weights[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(total), out_offsets
