"""Fleet reports against plain loops over the readings. All readings are made up for the tests,
but for those of the drift report, which is compared with SQL."""

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from conftest import duck_query
from helpers import assert_same_rows

from enginesense.operators.drift import distribution_drift
from enginesense.operators.rank import with_running_totals
from enginesense.plans.monitoring import (
    SENSOR_DRIFT_SQL,
    current_conditions,
    sensor_drift,
    shuffled_accuracies,
    threshold_costs,
    vehicles_to_inspect,
)
from enginesense.schema import FEATURES


def test_current_conditions(spark):
    draw, start = random.Random(6), datetime(2025, 3, 1)
    rows = [(i, draw.choice([None, 1, 2, 3, 4, 5, 5, 5, 5]), start + timedelta(hours=draw.randrange(60)),
             int(draw.random() < 0.7)) for i in range(300)]
    rows += [(1000, 7, start, 0), (1001, 8, start, 1), (1002, 8, start, 0)]
    want = {}
    for _, vehicle, at, condition in sorted((r for r in rows if r[1]), key=lambda r: (r[1], r[2], r[0])):
        n, broken, _, before, since = want.get(vehicle, (0, 0, None, None, None))
        want[vehicle] = (n + 1, broken + condition, at, condition, since if condition == before else at)
    got = current_conditions(spark.createDataFrame(
        rows, "reading_id long, vehicle_id long, recorded_at timestamp, Engine_Condition int")).collect()
    assert {r["vehicle_id"]: (r["readings"], r["breakdowns"], r["last_recorded_at"], r["Engine_Condition"],
                              r["condition_since"]) for r in got} == want
    assert {r["vehicle_id"]: r["last_reading_id"] for r in got}[8] == 1002


def test_running_totals(spark):
    """One group holds most rows and spans many partitions."""
    draw = random.Random(2)
    rows = [("a" if i % 10 else draw.choice("bc"), i, draw.randrange(9)) for i in range(500)]
    want, sums = {}, {}
    for group, i, n in rows:
        want[i] = sums[group] = sums.get(group, 0) + n
    got = with_running_totals(spark.createDataFrame(rows, "g string, i long, n long").repartition(5), ["g"], "i", ["n"])
    assert {r.i: r.upto_n for r in got.collect()} == want


def test_sensor_drift_matches_sql(spark, small):
    got = sensor_drift(spark, small).toPandas()
    got["month"] = pd.to_datetime(got["month"])
    assert len(got) >= 6
    assert_same_rows(got, duck_query(small, SENSOR_DRIFT_SQL))


def test_drift_of_missing_and_apart_values(spark):
    now = spark.createDataFrame([(1, 5.0, None), (1, 6.0, None), (2, 1.0, 3.0), (2, None, 3.0)], "p int, x double, y double")
    past = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "x double, y double")
    got = {(r.p, r.feature): r.distance for r in distribution_drift(now, past, ["x", "y"], "p").collect()}
    assert got == {(1, "x"): 1.0, (1, "y"): None, (2, "x"): 0.5, (2, "y"): 0.0}
    got = distribution_drift(now, past.limit(0), ["x"], "p").collect()
    assert {(r.p, r.distance, r.labelled_mean) for r in got} == {(1, None, None), (2, None, None)}


def test_threshold_costs(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(-5, 6) / 2, draw.randrange(2)) for _ in range(200)]
    got = threshold_costs(spark.createDataFrame(rows, "score double, Engine_Condition int")).collect()
    assert len(got) == len({s for s, _ in rows})
    broken = sum(y for _, y in rows)
    for r in got:
        alarms = [y for s, y in rows if s >= r.threshold]
        assert (r.alarms, r.caught, r.missed) == (len(alarms), sum(alarms), broken - sum(alarms))
        assert (r.precision, r.recall) == (sum(alarms) / len(alarms), sum(alarms) / broken)
        assert r.false_alarm_rate == (len(alarms) - sum(alarms)) / (200 - broken)


class OneSensor:
    """Stands in for a fitted model that looks at the first sensor alone."""

    def transform(self, df):
        return df.withColumn("prediction", F.coalesce(F.col(FEATURES[0]) > 0.5, F.lit(False)).cast("int"))


def test_shuffled_accuracies(spark):
    draw = random.Random(8)
    rows = [(i, *[draw.choice([None, draw.random(), draw.random()]) for _ in FEATURES]) for i in range(400)]
    rows = [(*r, int((r[1] or 0) > 0.5)) for r in rows]
    table = spark.createDataFrame(rows, ", ".join(["reading_id long", *[f"{c} double" for c in FEATURES],
                                                   "Engine_Condition int"]))
    got = shuffled_accuracies(OneSensor(), table).collect()
    assert got[0].feature == FEATURES[0] and 0.3 < got[0].importance < 0.6
    assert [r.importance for r in got[1:]] == [0.0] * 5 and {r.accuracy for r in got} == {1.0}
    assert [r.feature for r in got[1:]] == sorted(FEATURES[1:]) and [r["rank"] for r in got] == [1, 2, 3, 4, 5, 6]
    assert shuffled_accuracies(OneSensor(), table.orderBy(F.desc("reading_id")).repartition(7)).collect() == got


def test_vehicles_to_inspect(spark):
    draw, start = random.Random(9), datetime(2025, 3, 1)
    at = lambda: start + timedelta(hours=draw.randrange(90))
    rows = [(i, draw.choice([None, 1, 1, 1, 2, 3, 4, 5]), at(), int(draw.random() < 0.3)) for i in range(120)]
    filed = [(draw.randrange(140), draw.choice([None, at()]), draw.choice([None, 0, 1])) for _ in range(25)] * 2
    last = {}
    for reading, when, verdict in filed:
        vehicle = rows[reading][1] if reading < 120 else None
        if when and verdict is not None and vehicle:
            last[vehicle] = max(when, last.get(vehicle, when))
    want = []
    for v in range(1, 6):
        opened = [r for r in rows if r[1] == v and (v not in last or r[2] > last[v])]
        broken = [r[2] for r in opened if r[3]]
        if broken:
            want.append((-len(broken), min(broken), v, last.get(v), len(opened)))
    assert want
    got = vehicles_to_inspect(
        spark.createDataFrame(rows, "reading_id long, vehicle_id long, recorded_at timestamp, Engine_Condition int"),
        spark.createDataFrame(filed, "reading_id long, labeled_at timestamp, Engine_Condition int")).collect()
    assert [(-r.open_breakdowns, r.first_breakdown_at, r.vehicle_id, r.last_inspected_at, r.open_readings)
            for r in sorted(got, key=lambda r: r.position)] == sorted(want)
    assert sorted(r.position for r in got) == list(range(1, len(want) + 1))
