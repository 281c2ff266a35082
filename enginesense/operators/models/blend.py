"""Several fitted classifiers used as one."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scored_by(df: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Add ``score_<name>`` and ``prediction_<name>`` for each model, one after the other on the same rows.

    Models that are expressions of the features share a single pass.
    """
    own = lambda name: {c: f"{c}_{name}" for c in ("score", "prediction")}
    return reduce(lambda rows, named: named[1].transform(rows).withColumnsRenamed(own(named[0])), models.items(), df)


@dataclass(frozen=True)
class Member:
    """A fitted model, and whether its score is the probability of class 1."""
    model: Model
    probability: bool


class Blend(Model):
    """Adds ``score`` and ``prediction`` of all members together.

    If every member gives a probability, the score is their mean. If not, each
    member has one vote and the score is the share of votes for class 1. More
    than half is a prediction of 1, so a tie is one of 0.
    """

    def __init__(self, members: dict[str, Member]):
        super().__init__()
        if not members:
            raise ValueError("a blend needs a member")
        self.members = dict(members)

    def _transform(self, df: DataFrame) -> DataFrame:
        part = "score" if all(m.probability for m in self.members.values()) else "prediction"
        given = [F.col(f"{part}_{name}").cast("double") for name in self.members]
        rows = scored_by(df, {name: m.model for name, m in self.members.items()})
        mean = reduce(lambda a, b: a + b, given) / len(given)
        return (rows.withColumn("score", mean).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
                .drop(*[f"{c}_{name}" for name in self.members for c in ("score", "prediction")]))
