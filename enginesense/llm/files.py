"""Byte access to shared storage from tasks."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it for a local path or a URI."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def file_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """The ``path``, ``start`` and ``end`` of all splits of the files, dealt out to many tasks.

    A table of splits is tiny, so Spark would read all of them in one task if
    the number of partitions weren't named.
    """
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.where("length > 0 and path is not null").select("path", "length").distinct()
            .withColumn("start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))))
            .select("path", "start", F.least("length", F.col("start") + split_bytes).alias("end"))
            .repartition(parts, "path", "start"))
