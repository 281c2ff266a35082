"""Intermediate tables of one operator run, kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enginesense.session import work_dir


class Scratch:
    """Writes tables as Parquet below the session's checkpoint folder.

    A saved table cuts the lineage: when an executor is lost, only the step
    that reads the table runs again. ``finish`` saves the result and deletes
    the tables this object wrote before it, and no other files.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.base = work_dir(spark, purpose)
        self._made: list[str] = []

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        path = f"{self.base}/{len(self._made)}"
        df.write.options(**options).parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, df: DataFrame) -> DataFrame:
        earlier = list(self._made)
        result = self.save(df)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in earlier:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        return result
