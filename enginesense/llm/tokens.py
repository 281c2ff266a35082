"""Document lengths in flat token files that have no index.

A file holds the token ids of many documents one after the other, each closed
by an end-of-document id. Tasks read blocks of the files and find the ends
with one vectorised comparison. A document can span blocks, so a prefix scan
over the blocks' summaries, two numbers each, carries the open documents'
lengths on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enginesense.llm.files import file_splits, open_store
from enginesense.llm.scratch import Scratch

Batches = Iterator[pa.RecordBatch]


def _scanner(end_id: int, dtype: str, block_bytes: int) -> Callable[[Batches], Batches]:
    def scan(batches: Batches) -> Batches:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, inside = open_store(path)
                with store.open_input_file(inside) as f:
                    tokens = np.frombuffer(f.read_at(block_bytes, start), dtype)
                ends = np.flatnonzero(tokens == end_id)
                lengths = np.diff(ends, prepend=-1) - 1
                open_ = len(tokens) - (ends[-1] + 1 if len(ends) else 0)
                yield pa.RecordBatch.from_pydict(
                    {"path": [path], "start": [start], "lengths": [lengths], "open": [open_]},
                    pa.schema({"path": pa.string(), "start": pa.int64(), "lengths": pa.list_(pa.int64()),
                               "open": pa.int64()}))
    return scan


def token_counts(files: DataFrame, end_id: int, *, dtype: str = "uint16",
                 block_bytes: int = 16 << 20) -> DataFrame:
    """Number of tokens of every document in the files.

    ``files`` has a row per file with ``path`` and ``length`` in bytes;
    ``dtype`` is the tokens' numpy type. Returns ``path``, ``ordinal`` (the
    document's place in its file, from 0), ``n_tokens`` without the end id,
    and ``closed``, false for tokens after a file's last end id. Empty
    documents count; empty files, and rows without a path, give nothing.
    """
    width = np.dtype(dtype).itemsize
    block_bytes -= block_bytes % width
    scanned = Scratch(files.sparkSession, "blocks").save(file_splits(files, block_bytes).mapInArrow(
        _scanner(end_id, dtype, block_bytes), "path string, start long, lengths array<long>, open long"))
    order = Window.partitionBy("path").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Open tokens since the last block with an end: all so far, less those up to that block's end.
    carries = (scanned.select("path", "start", "open", F.size("lengths").alias("ends"))
               .withColumn("so_far", F.sum("open").over(order))
               .withColumn("settled", F.last(F.when(F.col("ends") > 0, F.col("so_far") - F.col("open")), True).over(before))
               .select("path", "start", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("ordinal"),
                       (F.col("so_far") - F.col("open") - F.coalesce("settled", F.lit(0))).alias("carried"),
                       F.lead("start").over(order).isNull().alias("last")))
    has_end = F.size("lengths") > 0
    stitched = scanned.hint("merge").join(carries, ["path", "start"])
    carried = F.transform("lengths", lambda n, i: F.struct(
        (F.col("ordinal") + i).alias("ordinal"), (n + F.when(i == 0, F.col("carried")).otherwise(0)).alias("n_tokens"),
        F.lit(True).alias("closed")))
    left = F.col("open") + F.when(has_end, 0).otherwise(F.col("carried"))
    rest = F.when(F.col("last") & (left > 0), F.array(F.struct(
        (F.col("ordinal") + F.size("lengths")).alias("ordinal"), left.alias("n_tokens"),
        F.lit(False).alias("closed")))).otherwise(F.array())
    return stitched.select("path", F.explode(F.concat(carried, rest)).alias("d")).select("path", "d.*")
