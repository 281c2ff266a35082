"""Words of whole texts as arrays, for work on many documents at a time.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. In UTF-8 these six are single bytes, so
splitting the encoded text gives exactly those words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are handled in slices of about this many bytes to bound memory.
SLICE_BYTES = 4 << 20

# Odd multipliers of the two independent window hashes.
STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def slices(batch: pa.RecordBatch, text_col: str,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    Yields the rows and their texts in UTF-8; a NULL text counts as empty.
    """
    texts = batch.column(text_col).cast(pa.binary()).fill_null(b"")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes) - sizes) // size
    edges = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *edges], [*edges, len(texts)]):
        if end > start:
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()


def split_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in order, and the offsets where each text starts
    (with the total at the end)."""
    per_text = [t.split() for t in texts]
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(w) for w in per_text], out=offsets[1:])
    return [w for words in per_text for w in words], offsets


def hash_words(words: list[bytes], seed: int = 0) -> np.ndarray:
    """64-bit hash of each word."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w, seed) for w in words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int, step: int = STEPS[0]) -> np.ndarray:
    """Hash of every run of ``width`` consecutive items of the array.

    A polynomial over 64-bit integers, from one prefix sum; entry i covers
    items i to i + width - 1. Equal runs give equal hashes anywhere.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    steps = np.full(n, step, np.uint64)
    steps[0] = 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(steps), out=sums[1:])
    back = np.full(n - width + 1, pow(step, -1, 1 << 64), np.uint64)
    back[0] = 1
    return mix((sums[width:] - sums[:-width]) * np.cumprod(back))


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = STEPS[0]) -> np.ndarray:
    """Hash of each run of items from a start up to its end, of any lengths.

    The polynomial of ``window_hashes``: equal runs give equal hashes anywhere.
    """
    powers, back = (np.full(len(hashes) + 1, x, np.uint64) for x in (step, pow(step, -1, 1 << 64)))
    powers[0] = back[0] = 1
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(powers)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * np.cumprod(back)[starts])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Positions in the joined word list where a window of ``width`` words
    starts and ends inside one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    total = int(counts.sum())
    first = np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
    return first + np.arange(total)


def text_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the text that holds each word position."""
    return np.searchsorted(offsets, positions, side="right") - 1
