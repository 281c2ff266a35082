"""enginesense: condition monitoring of engine sensor readings on Spark.

The package loads labelled and unlabelled engine readings, profiles them,
prepares features, trains, tunes and compares binary breakdown classifiers,
and scores new readings in batch or as a stream.

Sub-packages:

- ``sources``: readers and writers for readings (Parquet, CSV, JDBC) and
  model persistence.
- ``functions``: column expressions (missing-value handling, request parsing,
  label decoding, the normal quantile function, seeded hashing).
- ``operators``: distributed statistics, quantiles, ranks, feature
  preparation, splits, classifiers, metrics, search and ensembles.
- ``plans``: end-to-end jobs that read a folder of tables and return a
  result DataFrame.
- ``streaming``: the streaming scorer for scoring requests.
"""

__version__ = "0.1.0"
