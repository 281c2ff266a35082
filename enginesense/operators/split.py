"""Exact, stratified, repeatable train/test splits and cross-validation folds.

Rows are ordered within their class by a seeded 64-bit hash of the key (ties
broken by the key), which depends only on the data, not on partitioning. The
test set of a class is the first ``quota`` rows in that order; fold ``j`` of a
class is the j-th equal slice of it. Both need only a few order statistics
per class, which :func:`order_statistics` finds by distributed refinement, so
no window ever holds a whole class and the split is exact in size.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enginesense.functions.columns import seeded_hash
from enginesense.operators.quantiles import order_statistics

_H = "_order_hash"


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (one small aggregate)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(counts: dict, test_size: float) -> dict:
    """ceil(test_size·n) test rows shared among classes by largest remainder.

    Class c first gets floor(t·n_c/n); the rows still missing go to the
    classes with the largest remainders t·n_c mod n (ties: smaller class
    value first).
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    # The decimal test share taken exactly, so ceil(0.2·n) is n/5 rounded up.
    t = math.ceil(Fraction(str(test_size)) * n)
    quotas = {c: (t * k) // n for c, k in counts.items()}
    missing = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:missing]:
        quotas[c] += 1
    return quotas


def _boundaries(df: DataFrame, label: str, key: str, seed: int,
                ranks: dict) -> dict:
    """The row at each wanted rank of the (hash, key) order within a class.

    Returns ``{(class, rank): (hash, key or None)}``; the key is only given
    when other rows of the class share that hash.
    """
    hashed = df.select(F.col(label), F.col(key), seeded_hash(seed, key).alias(_H))
    stats = order_statistics(hashed, label, _H, lambda g, n: ranks.get(g, []))
    out = {}
    ties = {(g, r): s for (g, r), s in stats.items() if s.equal > 1}
    for (g, r), s in stats.items():
        if s.equal == 1:
            out[(g, r)] = (s.value, None)
    if ties:
        tie_rows = hashed.join(
            F.broadcast(df.sparkSession.createDataFrame(
                sorted({(g, s.value) for (g, _), s in ties.items()}),
                hashed.select(label, _H).schema)),
            [label, _H])
        tie_rows = tie_rows.withColumn("_tie_group", F.concat_ws(":", F.col(label), F.col(_H)))
        wanted = {}
        for (g, r), s in ties.items():
            wanted.setdefault(f"{g}:{s.value}", []).append(r - s.below)
        second = order_statistics(tie_rows, "_tie_group", key, lambda grp, n: wanted.get(grp, []))
        for (g, r), s in ties.items():
            out[(g, r)] = (s.value, second[(f"{g}:{s.value}", r - s.below)].value)
    return out


def _at_or_after(h: Column, k: Column, bound: tuple) -> Column:
    value, tie = bound
    if tie is None:
        return h >= F.lit(value)
    return (h > F.lit(value)) | ((h == F.lit(value)) & (k >= F.lit(tie)))


def _at_or_before(h: Column, k: Column, bound: tuple) -> Column:
    value, tie = bound
    if tie is None:
        return h <= F.lit(value)
    return (h < F.lit(value)) | ((h == F.lit(value)) & (k <= F.lit(tie)))


def _class_literal(c):
    return F.lit(c)


def split_rule(df: DataFrame, label: str, key: str, test_size: float = 0.2,
               seed: int = 42) -> Column:
    """Fit the stratified split on ``df`` and return a boolean test-row
    expression that only depends on label, key and literals, so it can be
    applied again to any copy of the same rows."""
    counts = class_counts(df, label)
    quotas = holdout_quotas(counts, test_size)
    ranks = {c: [q - 1] for c, q in quotas.items() if q > 0}
    bounds = _boundaries(df, label, key, seed, ranks) if ranks else {}
    h, k = seeded_hash(seed, key), F.col(key)
    is_test = F.lit(False)
    for c, q in quotas.items():
        if q == 0:
            continue
        cond = _at_or_before(h, k, bounds[(c, q - 1)])
        is_test = F.when(F.col(label) == _class_literal(c), cond).otherwise(is_test)
    return is_test


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Add ``split_col`` = 'test' for ceil(test_size·n) rows (shared among
    classes by largest remainder) and 'train' for the rest."""
    is_test = split_rule(df, label, key, test_size, seed)
    return df.withColumn(split_col, F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def fold_rule(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> Column:
    """Fit stratified folds on ``df``; returns the fold-number expression."""
    counts = class_counts(df, label)
    ranks = {c: [r for r in ((j * n + k - 1) // k for j in range(1, k)) if r < n]
             for c, n in counts.items()}
    bounds = _boundaries(df, label, key, seed, ranks)
    h, kc = seeded_hash(seed, key), F.col(key)
    fold = F.lit(0)
    for c, n in counts.items():
        expr = F.lit(0)
        for r in ranks[c]:
            expr = expr + F.when(_at_or_after(h, kc, bounds[(c, r)]), 1).otherwise(0)
        fold = F.when(F.col(label) == _class_literal(c), expr).otherwise(fold)
    return fold.cast("int")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42,
                     fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in 0..k−1; within each class fold sizes differ by at
    most one. Position p of a class with n rows goes to fold floor(p·k/n)."""
    return df.withColumn(fold_col, fold_rule(df, label, key, k, seed))
