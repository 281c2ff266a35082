"""Sharding and shuffling in two passes, with DataFrame functions only.

The first pass scatters rows by seeded hashes into buckets that fit in memory.
The second takes one bucket at a time, shuffles its rows (Fisher-Yates, by
``shuffle``) and gives them their places in the shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _score(key: Column, shard: int, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), key, F.lit(shard)).alias("score"), F.lit(shard).alias("shard"))


def shard_of(key: Column, shards: int, seed: int = 7) -> Column:
    """The shard with the highest hash of key and shard number.

    One more shard takes keys from all others, and moves none between them.
    """
    scores = [_score(key, s, seed) for s in range(shards)]
    return (F.greatest(*scores) if shards > 1 else reduce(lambda a, _: a, scores))["shard"]


def shuffled_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shards: int = 16,
                    seed: int = 7, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Deal rows into shards and shuffle each shard.

    Adds ``shard``, decided by the id and the number of shards alone, and
    ``slot``, the row's place in its shard, without gaps from 0 (replacing
    input columns of these names). A bucket holds about ``bucket_bytes`` of
    text, more only if a single text is larger.

    Rows with equal ids share a shard, those with a NULL id too; equal rows
    still get different slots. A NULL text counts as empty. Columns must be of
    types that can be ordered.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    total = docs.agg(F.sum(size + 1)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    docs = docs.drop("shard", "slot")
    scattered = docs.select(
        shard_of(F.col(id_col), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), id_col, text_col), F.lit(buckets)).alias("bucket"),
        F.struct(*docs.columns).alias("row"))
    counts = scattered.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    # The order before the shuffle is fixed, so a task that runs again repeats it.
    filled = (scattered.repartition(shards * buckets, "shard", "bucket")
              .groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
              .sortWithinPartitions("shard", "bucket")
              .withColumn("rows", F.shuffle("rows", seed)))
    return (filled.join(starts, ["shard", "bucket"])
            .select("shard", "start", F.posexplode("rows").alias("place", "row"))
            .select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot")))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write shuffled shards as Parquet, one folder per shard.

    Takes the options of ``shuffled_shards``; reading a shard by ``slot``
    gives its order.
    """
    shuffled_shards(docs, **options).write.partitionBy("shard").parquet(path)
