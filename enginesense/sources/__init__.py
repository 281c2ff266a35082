"""Readers and writers for engine readings, verdicts and scoring requests."""

from enginesense.sources.readings import (
    READINGS_SCHEMA,
    canonical_field_readings,
    canonical_readings,
    current_verdicts,
    distinct_requests,
    ingest_readings,
    load_field_readings,
    load_readings,
    read_readings_csv,
    read_readings_jdbc,
    read_table,
    table_path,
    write_readings_csv,
)

__all__ = [
    "READINGS_SCHEMA",
    "canonical_field_readings",
    "canonical_readings",
    "current_verdicts",
    "distinct_requests",
    "ingest_readings",
    "load_field_readings",
    "load_readings",
    "read_readings_csv",
    "read_readings_jdbc",
    "read_table",
    "table_path",
    "write_readings_csv",
]
