"""Removal of text that a document shares, line by line, with an earlier one.

Documents are paired through hashes of the lines they share. Each pair is
aligned with a patience diff, and the aligned blocks go from the later document.
The earlier ones are compared as they came, so a block can go from many.

A line that a third of all documents share must not pair them all with each
other. So each shared line first leads to one partner, the first document that
holds it. What that alignment leaves, because it came in another order or more
often, is aligned with the next holders, until a document has nothing shared
left or no holder is left. Only places of shared lines travel, never texts.

Short lines count together: blocks are looked up by their shortest parts that
have enough words, at most two per line.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enginesense.llm import words as W
from enginesense.llm.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# A third of all texts may share a line, so its rows are joined in so many tasks.
SPREAD = 8


def _anchors(a: list[int], b: list[int], box: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """Longest run of common lines of the box in the same order.

    Lines that are unique on both sides fix the order. Where there are none,
    all common lines do.
    """
    a0, a1, b0, b1 = box
    in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    common = in_a.keys() & in_b.keys()
    fixed = {x for x in common if in_a[x] == 1 == in_b[x]} or common
    places: dict[int, list[int]] = {}
    for j in range(b1 - 1, b0 - 1, -1):
        if b[j] in fixed:
            places.setdefault(b[j], []).append(j)
    tails: list[int] = []
    last: list[tuple[int, int]] = []
    before: dict[tuple[int, int], tuple[int, int] | None] = {}
    for i in range(a0, a1):
        # From the last place to the first, so that a line of ``a`` is used once.
        for j in places.get(a[i], ()):
            k = bisect_left(tails, j)
            before[i, j] = last[k - 1] if k else None
            tails[k:k + 1], last[k:k + 1] = [j], [(i, j)]
    run = []
    at = last[-1] if last else None
    while at:
        run.append(at)
        at = before[at]
    return run[::-1]


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Patience alignment of two lists of line hashes: matched positions, in order."""
    matched: list[tuple[int, int]] = []
    boxes = [(0, len(a), 0, len(b))]
    while boxes:
        a0, a1, b0, b1 = boxes.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 < a1 and b0 < b1:
            at = (a0, b0)
            anchors = _anchors(a, b, (a0, a1, b0, b1))
            for i, j in anchors:
                boxes.append((at[0], i, at[1], j))
                at = (i + 1, j + 1)
                matched.append((i, j))
            if anchors:
                boxes.append((at[0], a1, at[1], b1))
    return sorted(matched)


def shortest_runs(sizes: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of lines that reach ``least`` words and are as short as can be.

    From each line on, and up to each line, there is one such run at most.
    ``sizes`` has the words of all texts' lines, ``offsets`` where each text
    starts, with the total at the end. The runs inside any longer run that
    has ``least`` words cover it.
    """
    n = len(sizes)
    words = np.concatenate([[0], np.cumsum(sizes)])
    line, counts = np.arange(n), np.diff(offsets)
    end = np.maximum(np.searchsorted(words, words[:-1] + least), line + 1)
    start = np.minimum(np.searchsorted(words, words[1:] - least, side="right") - 1, line)
    onward, upto = end <= np.repeat(offsets[1:], counts), start >= np.repeat(offsets[:-1], counts)
    runs = np.unique(np.concatenate([line[onward] * (n + 1) + end[onward], start[upto] * (n + 1) + line[upto] + 1]))
    return runs // (n + 1), runs % (n + 1)


def _runs(least: int) -> Callable[[Batches], Batches]:
    def runs(batches: Batches) -> Batches:
        for batch in batches:
            for rows, texts in W.slices(batch, "text"):
                split = [t.split(b"\n") for t in texts]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in split])])
                lines = [line.strip() for x in split for line in x]
                sizes = np.fromiter((len(line.split()) for line in lines), np.int64, len(lines))
                start, end = shortest_runs(sizes, offsets, least)
                if not len(start):
                    continue
                owner = W.text_of(start, offsets)
                run = W.run_hashes(W.hash_words(lines), start, end).view(np.int64)
                order = np.lexsort((start, run, owner))
                owner, run, start, end = owner[order], run[order], start[order], end[order]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(run) != 0)]))
                places = pa.ListArray.from_arrays(np.append(new, len(run)).astype(np.int32),
                                                  (start - offsets[owner]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(owner[new])), pa.array(run[new]),
                     pa.array((end - start)[new].astype(np.int32)), places], ["id", "run", "size", "places"])
    return runs


def align_with_each(mine: dict[int, tuple[int, list[int]]],
                    partners: dict[int, dict[int, list[int]]]) -> tuple[list[tuple[int, int]], dict[int, list[int]]]:
    """Align a text with one partner after the other, each time with what is left of it.

    ``mine`` has the size and places of the text's runs of lines, ``partners``
    the places of the same runs in other texts. Returns starts and ends of the
    aligned runs, and the places of the runs that no alignment covers.
    """
    left = sorted((place, size, run) for run, (size, places) in mine.items() for place in places)
    aligned: list[tuple[int, int]] = []
    covered: set[int] = set()
    for partner in sorted(partners):
        theirs = partners[partner]
        here = [x for x in left if x[2] in theirs]
        there = sorted((place, mine[run][0], run) for run, places in theirs.items() for place in places)
        for _, j in align([x[2] for x in there], [x[2] for x in here]):
            place, size, _ = here[j]
            aligned.append((place, place + size))
            covered.update(range(place, place + size))
        left = [x for x in left if not covered.issuperset(range(x[0], x[0] + x[1]))]
        if not left:
            break
    rest: dict[int, list[int]] = {}
    for place, _, run in left:
        rest.setdefault(run, []).append(place)
    return aligned, rest


def _aligner(offered: int) -> Callable[[Batches], Batches]:
    """Align each text with its partners; a run that had fewer than ``offered`` has no further ones."""
    def aligner(batches: Batches) -> Batches:
        for batch in batches:
            out = []
            for text, shared in zip(batch.column("id").to_pylist(), batch.column("shared")):
                mine, partners, last = {}, {}, {}
                for x in shared.as_py():
                    mine[x["run"]] = x["size"], x["places"]
                    partners.setdefault(x["partner"], {})[x["run"]] = x["theirs"]
                    last.setdefault(x["run"], []).append(x["partner"])
                aligned, rest = align_with_each(mine, partners)
                out.append({"id": text, "aligned": [{"start": a, "end": b} for a, b in aligned],
                            "left": [{"run": run, "size": mine[run][0], "places": places, "after": max(last[run])}
                                     for run, places in rest.items() if len(last[run]) >= offered]})
            yield pa.RecordBatch.from_pylist(out, _ALIGNED)
    return aligner


_ALIGNED = pa.schema({
    "id": pa.int64(),
    "aligned": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    "left": pa.list_(pa.struct({"run": pa.int64(), "size": pa.int32(), "places": pa.list_(pa.int32()),
                                "after": pa.int64()}))})


def _join_runs(rows: DataFrame, by_run: DataFrame) -> DataFrame:
    """Join on the run, with the rows of each one spread by their text."""
    copies = by_run.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    return rows.withColumn("part", part).join(copies.hint("merge"), ["run", "part"]).drop("part")


def _alignments(runs: DataFrame, scratch: Scratch) -> DataFrame:
    """Aligned runs of each text with earlier ones, as rows of ``id`` and ``aligned``."""
    holders = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = scratch.save(_join_runs(runs, holders.drop("last")))
    offers = shared.where("id = first")
    left = shared.where("id > first").drop("first")
    offered, done = 1, []
    while True:
        offers = offers.select("run", F.col("id").alias("partner"), F.col("places").alias("theirs"))
        pairs = _join_runs(left, offers).where("partner < id")
        step = scratch.save(
            pairs.groupBy("id").agg(F.collect_list(F.struct("run", "size", "places", "partner", "theirs")).alias("shared"))
            .mapInArrow(_aligner(offered), "id long, aligned array<struct<start:int,end:int>>, "
                        "left array<struct<run:long,size:int,places:array<int>,after:long>>"))
        done.append(step.select("id", "aligned"))
        rest = step.select("id", F.inline("left"))
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        # Twice as many holders each time, so that a line repeated a thousand times takes ten steps.
        offered = max(8, 2 * offered)
        after = rest.groupBy("run").agg(F.min("after").alias("after"))
        place = F.row_number().over(Window.partitionBy("run").orderBy("id"))
        offers = (_join_runs(shared, after).where("id > after")
                  .withColumn("place", place).where(F.col("place") <= offered))
        left = rest.drop("after")


def _covered(batches: Batches) -> Batches:
    """For each text, which of its lines lie in one of the runs."""
    for batch in batches:
        gone = []
        for runs in batch.column("runs"):
            start, end = (runs.values.field(c).to_numpy() for c in ("start", "end"))
            edge = np.bincount(start, minlength=end.max() + 1) - np.bincount(end)
            gone.append(np.cumsum(edge)[:-1] > 0)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(gone, pa.list_(pa.bool_()))], ["id", "gone"])


def remove_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                        min_words: int = 3) -> DataFrame:
    """Delete from each text the blocks of lines that align with an earlier one.

    The document with the smaller id is the earlier one. Shared lines, and
    blocks of them, count from ``min_words`` words on; white space at a line's
    ends doesn't matter. Of two shared lines in swapped order, one alignment
    takes one; the other stays if no other earlier document holds it. In the
    same way, a line goes as often as an earlier document has it. All columns
    come back, with the new text in place of the old, and ``n_lines`` and
    ``n_removed_lines`` added (replacing input columns of these names).

    Texts without a shared line, NULL and empty ones included, are unchanged.
    Texts of any length are compared whole. Rows with a NULL id are neither
    changed nor compared. Rows that share an id must be equal and are not
    compared with each other.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = scratch.save(texts.where("id is not null and text is not null").mapInArrow(
        _runs(min_words), "id long, run long, size int, places array<int>"))
    gone = (_alignments(runs, scratch).where("size(aligned) > 0")
            .groupBy("id").agg(F.flatten(F.collect_list("aligned")).alias("runs"))
            .mapInArrow(_covered, "id long, gone array<boolean>"))
    # Longer than any column of the input, so that the names can't clash.
    own = "_" * max(map(len, docs.columns))
    key, mark = f"{own}id", f"{own}gone"
    gone = scratch.save(gone.select(F.col("id").alias(key), F.col("gone").alias(mark)))
    lines = F.split(F.col(text_col), "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.coalesce(F.get(mark, i), F.lit(False))), "\n")
    # The changed documents grow with the corpus, so they are merged at every size, never broadcast.
    return (docs.hint("merge").join(gone, F.col(id_col).cast("long") == F.col(key), "left")
            .withColumns({text_col: F.when(F.col(mark).isNull(), F.col(text_col)).otherwise(left),
                          "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)),
                          "n_removed_lines": F.coalesce(F.size(F.filter(mark, lambda g: g)), F.lit(0))})
            .drop(key, mark))
