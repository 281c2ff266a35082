"""Loading engine readings into the canonical table.

The canonical readings table has one row per ``reading_id``; the six features
are doubles with NaN turned into NULL, and the label is an int. Sources may
deliver the same reading more than once (exact copies), so every loader
de-duplicates on the key. De-duplication is a hash shuffle on ``reading_id``;
the key has no hot values, so the shuffle stays balanced at any size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enginesense.functions.columns import nan_to_null
from enginesense.schema import (
    FEATURES,
    KEY,
    LABEL,
    RECORDED_AT,
    REQUEST_KEY,
    SOURCE_TO_CANONICAL,
    VEHICLE,
)

# Labelled readings as delivered: engine speed arrives as an integer count.
READINGS_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField(VEHICLE, T.LongType()),
    T.StructField(RECORDED_AT, T.TimestampType()),
    T.StructField("Engine_rpm", T.LongType()),
    T.StructField("Lub_oil_pressure", T.DoubleType()),
    T.StructField("Fuel_pressure", T.DoubleType()),
    T.StructField("Coolant_pressure", T.DoubleType()),
    T.StructField("lub_oil_temp", T.DoubleType()),
    T.StructField("Coolant_temp", T.DoubleType()),
    T.StructField(LABEL, T.IntegerType()),
])

CANONICAL_COLUMNS = [KEY, VEHICLE, RECORDED_AT, *FEATURES, LABEL]


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    if "://" in folder:
        return f"{folder.rstrip('/')}/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def canonical_readings(raw: DataFrame, labelled: bool = True) -> DataFrame:
    """Project raw readings onto the canonical columns and drop repeated copies.

    Features are cast to double with NaN as NULL; the label, when present, is
    cast to int. Copies that share a ``reading_id`` are identical, so keeping
    any one of them is exact.
    """
    cols = [F.col(KEY).cast("long").alias(KEY)]
    if VEHICLE in raw.columns:
        cols.append(F.col(VEHICLE).cast("long").alias(VEHICLE))
    if RECORDED_AT in raw.columns:
        cols.append(F.col(RECORDED_AT).alias(RECORDED_AT))
    cols += [nan_to_null(c).alias(c) for c in FEATURES]
    if labelled:
        cols.append(F.col(LABEL).cast("int").alias(LABEL))
    return raw.select(*cols).dropDuplicates([KEY])


def canonical_field_readings(raw: DataFrame) -> DataFrame:
    """Canonical unlabelled readings: the labelled layout without the label."""
    return canonical_readings(raw, labelled=False)


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical labelled readings from ``engine_readings`` in ``folder``."""
    return canonical_readings(read_table(spark, folder, "engine_readings"))


def load_field_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical unlabelled readings from ``field_readings`` in ``folder``."""
    return canonical_field_readings(read_table(spark, folder, "field_readings"))


def current_verdicts(labels: DataFrame) -> DataFrame:
    """The current inspection verdict per reading.

    Among a reading's rows with a non-NULL verdict, the latest ``labeled_at``
    wins; a NULL ``labeled_at`` counts as the oldest, and a tie between
    different verdicts gives 1. The aggregate is a ``max`` of an ordering
    struct, so it combines map-side and a reading inspected very often costs
    no more than any other.
    """
    order = F.struct(
        F.col("labeled_at").isNotNull().alias("dated"),
        F.col("labeled_at").alias("at"),
        F.col(LABEL).cast("int").alias("verdict"),
    )
    return (labels.where(F.col(LABEL).isNotNull())
            .groupBy(KEY)
            .agg(F.max(order).alias("_latest"))
            .select(KEY, F.col("_latest.verdict").alias(LABEL)))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Scoring requests with resubmitted copies (same ``request_id``) removed."""
    return requests.dropDuplicates([REQUEST_KEY])


def _validate(df: DataFrame) -> None:
    """Fail unless every key is present and every label is 0 or 1."""
    bad = df.agg(
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        F.count_if(F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1)).alias("bad_labels"),
    ).first()
    if bad["null_keys"] or bad["bad_labels"]:
        raise ValueError(
            f"readings rejected: {bad['null_keys']} rows without reading_id, "
            f"{bad['bad_labels']} rows with a label outside {{0, 1}}")


def _write_canonical(df: DataFrame, target: str) -> None:
    df.select(*CANONICAL_COLUMNS).write.mode("overwrite").parquet(target)


def ingest_readings(spark: SparkSession, source: str, target: str,
                    fmt: str = "parquet") -> DataFrame:
    """Load raw labelled readings and write the canonical readings table.

    The source is read with an explicit schema; extra source columns are
    ignored. The job validates keys and labels before writing anything, drops
    re-delivered copies and replaces the previous version of ``target``.
    Loading the same input again leaves the same table.
    """
    if os.path.abspath(source) == os.path.abspath(target):
        raise ValueError("source and target must differ")
    names = [f.name for f in READINGS_SCHEMA.fields]
    raw = spark.read.format(fmt).load(source).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in READINGS_SCHEMA.fields])
    raw = raw.select(*names)
    _validate(raw)
    _write_canonical(canonical_readings(raw), target)
    return spark.read.parquet(target)


# Labelled readings as a headered CSV file carrying the source column names.
def _csv_schema() -> T.StructType:
    canonical_to_source = {v: k for k, v in SOURCE_TO_CANONICAL.items()}
    fields = []
    for f in READINGS_SCHEMA.fields:
        name = canonical_to_source.get(f.name, f.name)
        dtype = T.DoubleType() if f.name in FEATURES else f.dataType
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def read_readings_csv(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Read labelled readings from headered CSV files with source column names.

    Columns are bound by header name against an explicit schema, so their
    order in the file does not matter and extra columns are ignored. Empty
    fields are NULL. The result is the canonical readings table; with
    ``target`` it is validated and written there first.
    """
    wanted = {f.name: f for f in _csv_schema()}
    header = spark.read.option("header", True).csv(path).columns
    in_file_order = T.StructType([wanted.get(c, T.StructField(c, T.StringType())) for c in header])
    raw = (spark.read.option("header", True)
           .option("enforceSchema", False)
           .option("mode", "FAILFAST")
           .option("nanValue", "NaN")
           .schema(in_file_order)
           .csv(path)
           .select(*(F.col(f"`{c}`") for c in wanted)))
    renamed = raw.withColumnsRenamed(
        {k: v for k, v in SOURCE_TO_CANONICAL.items() if k in raw.columns})
    if target is None:
        return canonical_readings(renamed)
    _validate(renamed)
    _write_canonical(canonical_readings(renamed), target)
    return spark.read.parquet(target)


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Write readings as headered CSV with the source column names."""
    canonical_to_source = {v: k for k, v in SOURCE_TO_CANONICAL.items()}
    out = readings.withColumnsRenamed(
        {c: canonical_to_source[c] for c in readings.columns if c in canonical_to_source})
    (out.write.mode("overwrite").option("header", True)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_readings_jdbc(spark: SparkSession, url: str, table: str = "prediction",
                       properties: dict | None = None, num_partitions: int = 8,
                       target: str | None = None) -> DataFrame:
    """Read the labelled readings table from a relational database.

    The read is split into ``num_partitions`` ranges of ``reading_id``; Spark's
    partitioned JDBC scan gives the first range everything below the lower
    bound (NULL keys included) and the last everything above the upper bound,
    so the ranges cover every row exactly once. Credentials travel in
    ``properties`` from the caller. Source column names (with spaces) and
    canonical names are both accepted.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({KEY}) AS lo, MAX({KEY}) AS hi FROM {table}) b",
        properties=props).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(url, table, column=KEY, lowerBound=int(lo),
                              upperBound=int(hi) + 1,
                              numPartitions=max(1, int(num_partitions)),
                              properties=props)
    raw = raw.withColumnsRenamed(
        {k: v for k, v in SOURCE_TO_CANONICAL.items() if k in raw.columns})
    raw = raw.select(*[F.col(c.upper()).alias(c) if c not in raw.columns and c.upper() in raw.columns
                       else F.col(c) for c in CANONICAL_COLUMNS])
    if target is None:
        return canonical_readings(raw)
    _validate(raw)
    _write_canonical(canonical_readings(raw), target)
    return spark.read.parquet(target)
