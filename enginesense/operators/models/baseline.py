"""The majority-class baseline."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Majority(Estimator):
    """Always predicts the most frequent training class (ties: 1); the score
    is the training share of class 1."""

    def __init__(self, label: str):
        super().__init__()
        self.label = label

    def _fit(self, df: DataFrame) -> "MajorityModel":
        share = df.agg(F.avg(F.col(self.label).cast("double"))).first()[0] or 0.0
        return MajorityModel(share)


class MajorityModel(Model):
    def __init__(self, share: float):
        super().__init__()
        self.share = share

    def _transform(self, df: DataFrame) -> DataFrame:
        return (df.withColumn("score", F.lit(float(self.share)))
                .withColumn("prediction", F.lit(1 if self.share >= 0.5 else 0)))
