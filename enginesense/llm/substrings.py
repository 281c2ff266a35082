"""Removal of long word passages that occur more than once in a corpus.

A passage of ``window`` words is removed wherever it occurs if the same word
sequence also starts anywhere else. Comparing every window of the corpus is
costly, so fixed blocks anchor the search:

1. Each text is cut into non-overlapping blocks, short enough that every
   window holds a whole one. All rolling windows of a block's length probe the
   blocks. A block that nothing but itself matches rules out every passage
   around it, which leaves little more than the repeated parts.
2. From the blocks with a match, the search extends left and right over all
   windows that hold no ruled-out block, and compares these in full. Runs of
   matching windows are the maximal repeats.

Both steps ask which hashes occur only once. Hashes travel packed into one
array per text slice and hash range, and a slice sends each hash once, so a
passage that a third of all texts share costs no task more than one entry per
slice. Only places of hashes seen once come back, at most one per hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enginesense.llm import words as W
from enginesense.llm.scratch import Scratch

Batches = Iterator[pa.RecordBatch]
# Texts of about this size share a range of hashes.
RANGE_BYTES = 64 << 20
_PACKED = "part int, marks binary, places binary, ids binary, spots binary"


def _pack(keys: np.ndarray, parts: np.ndarray, placed: np.ndarray, ids: np.ndarray,
          spots: np.ndarray) -> pa.RecordBatch:
    """One row per hash range with the slice's distinct keys.

    A key that the slice holds once, at a position marked in ``placed``, goes
    to ``places`` with its text's id and its spot; all others go to ``marks``.
    """
    order = np.lexsort((~placed, keys, parts))
    keys, parts, placed = keys[order], parts[order], placed[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])
    at = np.flatnonzero(new)
    alone = placed[at] & (np.diff([*at, len(keys)]) == 1)
    keys, parts, order = keys[at], parts[at], order[at]
    found = np.unique(parts)
    rows = []
    for a, b in zip(np.searchsorted(parts, found), np.searchsorted(parts, found, side="right")):
        one, where = alone[a:b], order[a:b][alone[a:b]]
        rows.append((keys[a:b][~one].tobytes(), keys[a:b][one].tobytes(),
                     ids[where].tobytes(), spots[where].astype(np.int32).tobytes()))
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(found, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
        ["part", "marks", "places", "ids", "spots"])


def _singles(packed: DataFrame, kind: type, name: str) -> DataFrame:
    """Spots whose key occurs nowhere else, as one array per id."""
    def alone(group: pd.DataFrame) -> pd.DataFrame:
        read = lambda c, dtype: np.frombuffer(b"".join(group[c]), dtype)
        keys, back, counts = np.unique(read("places", kind), return_inverse=True, return_counts=True)
        marks = read("marks", kind)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, marks), len(keys) - 1)
            counts[at[keys[at] == marks]] = 2
        once = counts[back] == 1
        return pd.DataFrame({"id": read("ids", np.int64)[once], "spot": read("spots", np.int32)[once]})

    return (packed.groupBy("part").applyInPandas(alone, "id long, spot int")
            .groupBy("id").agg(F.collect_list("spot").alias(name)))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices as rows, words, offsets, word hashes, and ids with a validity mask."""
    for rows, texts in W.slices(batch, "text"):
        words, offsets = W.split_words(texts)
        ids = rows.column("id")
        yield (rows, words, offsets, W.hash_words(words),
               ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False))


def _probe(block: int, parts: int) -> Callable[[Batches], Batches]:
    def probe(batches: Batches) -> Batches:
        for batch in batches:
            for _, _, offsets, hashes, ids, valid in _texts(batch):
                starts = W.window_starts(offsets, block)
                keys = W.window_hashes(hashes, block)[starts] if len(starts) else np.empty(0, np.uint64)
                owner = W.text_of(starts, offsets)
                spots = starts - offsets[owner]
                yield _pack(keys.astype(np.uint32), ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int32),
                            (spots % block == 0) & valid[owner], ids[owner], spots)
    return probe


def _spots(rows: pa.RecordBatch, name: str, offsets: np.ndarray) -> np.ndarray:
    """Word positions in the slice of a column of spot arrays."""
    column = rows.column(name)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy() + np.repeat(offsets[:-1], lengths)


def _extended(rows: pa.RecordBatch, offsets: np.ndarray, block: int, window: int) -> np.ndarray:
    """Starts of windows that hold no ruled-out block."""
    starts = W.window_starts(offsets, window)
    lone = np.zeros(offsets[-1] + 1, np.int64)
    lone[_spots(rows, "lone_blocks", offsets) + 1] = 1
    before = np.cumsum(lone)
    return starts[before[starts + window - block + 1] == before[starts]]


def _compare(block: int, window: int, parts: int) -> Callable[[Batches], Batches]:
    def compare(batches: Batches) -> Batches:
        for batch in batches:
            for rows, _, offsets, hashes, ids, valid in _texts(batch):
                starts = _extended(rows, offsets, block, window)
                if not len(starts):
                    continue
                keys, other = (W.window_hashes(hashes, window, step)[starts] for step in W.STEPS)
                owner = W.text_of(starts, offsets)
                yield _pack(keys, (other % np.uint64(parts)).astype(np.int32),
                            valid[owner], ids[owner], starts - offsets[owner])
    return compare


def _cut(block: int, window: int) -> Callable[[Batches], Batches]:
    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for rows, words, offsets, _, _, valid in _texts(batch):
                repeated = np.zeros(offsets[-1] + 1, bool)
                starts = _extended(rows, offsets, block, window)
                repeated[starts[valid[W.text_of(starts, offsets)]]] = True
                repeated[_spots(rows, "lone_windows", offsets)] = False
                edge = np.zeros(offsets[-1] + 1, np.int64)
                edge[:-1] = repeated[:-1]
                edge[window:] -= repeated[:len(edge) - window]
                gone = np.cumsum(edge)[:-1] > 0
                before = np.concatenate([[0], np.cumsum(gone)])
                removed = before[offsets[1:]] - before[offsets[:-1]]
                kept = []
                for a, b, n in zip(offsets, offsets[1:], removed):
                    kept.append(b" ".join([w for w, g in zip(words[a:b], gone[a:b]) if not g] if n else words[a:b]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.diff(offsets)), pa.array(removed),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "kept_text"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   window: int = 35) -> DataFrame:
    """Remove every word that lies in a repeated passage of ``window`` words.

    Returns per row the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by one space. Passages are judged on the input, not
    on what is left, so every copy goes, the first included.

    NULL, empty and short texts lose nothing. A row with a NULL id is kept
    whole, but its passages count as occurrences when others are looked up.
    Rows that share an id must be equal; they are copies of each other. Other
    columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    block = (window + 1) // 2
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Each range of hashes is compared in one piece, so their number follows the size of the texts.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    blocks = scratch.save(_singles(texts.mapInArrow(_probe(block, parts), _PACKED), np.uint32, "lone_blocks"))
    ruled = texts.join(blocks, "id", "left")
    windows = _singles(ruled.mapInArrow(_compare(block, window, parts), _PACKED), np.uint64, "lone_windows")
    return (ruled.join(windows, "id", "left")
            .mapInArrow(_cut(block, window), "id long, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
