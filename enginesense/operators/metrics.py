"""Classification metrics over scored tables (label and prediction columns).

Each metric is one aggregate of conditional counts, so it runs in a single
scan with map-side combining however large the scored table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str, prediction: str,
                     by: list[str] | None = None) -> DataFrame:
    """Counts of true positives, false positives, true negatives and false
    negatives (class 1 positive), optionally per group."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 0) & (p == 0)).alias("tn"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
            F.count(F.lit(1)).alias("rows")]
    return scored.groupBy(*(by or [])).agg(*aggs)


def confusion_matrix(scored: DataFrame, label: str, prediction: str,
                     actual_col: str = "actual", predicted_col: str = "predicted") -> DataFrame:
    """Rows per (actual, predicted) in {0,1}², zero cells included."""
    c = confusion_counts(scored, label, prediction)
    return c.select(F.inline(F.array(
        *[F.struct(F.lit(a).alias(actual_col), F.lit(b).alias(predicted_col),
                   F.col(n).cast("long").alias("rows"))
          for a, b, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])))


def _safe(num, den):
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def accuracy(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: scored rows and the share of correct predictions."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def binary_f1(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """F1 of class 1: 2·TP / (2·TP + FP + FN), 0 when that is 0/0."""
    c = confusion_counts(scored, label, prediction)
    return c.select(_safe(2.0 * F.col("tp"), 2.0 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def classification_report(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro
    and weighted averages; any 0/0 is 0."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    n = F.col("rows")
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    f1_1, f1_0 = _safe(2 * p1 * r1, p1 + r1), _safe(2 * p0 * r0, p0 + r0)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    w1, w0 = _safe(s1.cast("double"), n), _safe(s0.cast("double"), n)
    rows = [
        ("0", p0, r0, f1_0, s0),
        ("1", p1, r1, f1_1, s1),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
         _safe(tp + tn, n.cast("double")), n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        ("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n),
    ]
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                 f.alias("f1"), s.cast("long").alias("support"))
        for name, p, r, f, s in rows])))


def summary_metrics(scored: DataFrame, label: str, prediction: str,
                    by: list[str] | None = None) -> DataFrame:
    """accuracy, balanced accuracy, ROC AUC of hard predictions (equal to
    balanced accuracy for 0/1 predictions) and support-weighted F1, per group."""
    c = confusion_counts(scored, label, prediction, by)
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    n = F.col("rows").cast("double")
    r1, r0 = _safe(tp, tp + fn), _safe(tn, tn + fp)
    p1, p0 = _safe(tp, tp + fp), _safe(tn, tn + fn)
    f1_1, f1_0 = _safe(2 * p1 * r1, p1 + r1), _safe(2 * p0 * r0, p0 + r0)
    balanced = (r0 + r1) / 2
    return c.select(*(by or []),
                    _safe(tp + tn, n).alias("accuracy"),
                    balanced.alias("balanced_accuracy"),
                    balanced.alias("roc_auc"),
                    _safe(f1_1 * (tp + fn) + f1_0 * (tn + fp), n).alias("f1_weighted"),
                    _safe(2 * tp, 2 * tp + fp + fn).alias("f1"))
