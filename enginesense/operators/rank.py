"""Global row positions in a total order, computed in parallel.

``row_number()`` over a window without ``partitionBy`` moves the whole table
into one task. Here the table is instead sorted with Spark's range-partitioned
sort (the order must be total, so ties in the sort keys are broken by a
unique column and a hot value is spread over many partitions), each row is
tagged with its partition and its index inside the partition, and the sorted,
tagged rows are checkpointed to the shared checkpoint folder so later scans
see exactly the same partitions even after an executor loss. The position of
a row is then the number of rows in earlier partitions (a running sum over a
table with one row per partition, broadcast back) plus its index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enginesense.session import checkpoint_dir


def with_positions(df: DataFrame, order: list[Column | str],
                   position_col: str = "position") -> DataFrame:
    """Add a 0-based ``position_col`` following ``order``.

    ``order`` must be a total order (end it with a unique key). The result is
    backed by a reliable checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(position_col,
                        (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("long"))
            .drop("_part", "_mono", "_first", "_offset"))


def with_running_totals(df: DataFrame, group: list[str], order: str, amounts: list[str]) -> DataFrame:
    """Add ``upto_<amount>``: the sum of each amount over the group's rows up to this one.

    ``order`` must be unique within a group. A group may hold most of the
    table: rows are range-partitioned in order, summed up per partition, and
    each partition starts from the totals of the ones before it. The result is
    backed by a reliable checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*group, order)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group in it; groups lie side by side, so that is about a row per partition.
    starts = (tagged.groupBy(*group, "_part").agg(*[F.sum(a).alias(a) for a in amounts])
              .select(*group, "_part", *[F.coalesce(F.sum(a).over(before), F.lit(0)).alias(f"_{a}") for a in amounts]))
    here = Window.partitionBy(*group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (tagged.select("*", *[F.sum(a).over(here).alias(f"upto_{a}") for a in amounts])
            .join(starts, [*group, "_part"])
            .withColumns({f"upto_{a}": F.col(f"upto_{a}") + F.col(f"_{a}") for a in amounts})
            .drop("_part", *[f"_{a}" for a in amounts]))
