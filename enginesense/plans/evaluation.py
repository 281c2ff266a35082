"""Metric jobs over a scored readings table.

The scored table pairs every reading's label with a fixed stand-in rule
(engine speed below 760 means breakdown; a missing speed means normal), so
the metrics can be checked independently of any trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enginesense.operators import metrics
from enginesense.plans.sql import READINGS_CTE
from enginesense.schema import KEY, LABEL
from enginesense.sources.readings import load_readings

STAND_IN_RPM = 760


def stand_in_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its label and the stand-in prediction."""
    df = load_readings(spark, folder)
    rule = F.coalesce((F.col("Engine_rpm") < STAND_IN_RPM).cast("int"), F.lit(0))
    return df.select(KEY, LABEL, rule.alias("prediction"))


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows and the share of correct stand-in predictions."""
    return metrics.accuracy(stand_in_scored(spark, folder), LABEL, "prediction")


def confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows by actual and predicted label, zero cells included."""
    return metrics.confusion_matrix(stand_in_scored(spark, folder), LABEL, "prediction")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return metrics.classification_report(stand_in_scored(spark, folder), LABEL, "prediction")


def binary_f1_report(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of the breakdown class."""
    return metrics.binary_f1(stand_in_scored(spark, folder), LABEL, "prediction")


_SCORED = "WITH " + READINGS_CTE + """,
scored AS (SELECT Engine_Condition AS y, CASE WHEN Engine_rpm < 760 THEN 1 ELSE 0 END AS p
           FROM readings),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn,
             count(*) AS n FROM scored)"""

ACCURACY_SQL = _SCORED + """
SELECT n AS rows, (tp + tn) / n AS accuracy FROM c
"""

CONFUSION_SQL = _SCORED + """
SELECT * FROM (SELECT 0 AS actual, 0 AS predicted, tn AS rows FROM c
               UNION ALL SELECT 0, 1, fp FROM c UNION ALL SELECT 1, 0, fn FROM c
               UNION ALL SELECT 1, 1, tp FROM c)
"""

BINARY_F1_SQL = _SCORED + """
SELECT CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c
"""

CLASSIFICATION_REPORT_SQL = _SCORED + """,
k AS (
  SELECT '0' AS label, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS precision,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS recall, tn + fp AS support, n FROM c
  UNION ALL
  SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tp + fn, n FROM c
),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0 END AS f1 FROM k)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / n, n FROM c
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / max(n), sum(recall * support) / max(n),
                 sum(f1 * support) / max(n), max(n) FROM f
"""
