"""Lap jobs move the large lap table as little as possible, in partitions that fit a task."""

import pytest
from pyspark.sql import functions as F

from paddock.plans import laps


@pytest.fixture
def tables(spark):
    rows = [(1, driver, lap, 1, "1:30.000", 90000 + driver * lap) for driver in (1, 2, 3) for lap in range(1, 13)]
    lap_times = spark.createDataFrame(rows, "race_id long, driver_id long, lap int, position int, time string, milliseconds int")
    pit_stops = spark.createDataFrame([(1, d, 1, 6) for d in (1, 2, 3)], "race_id long, driver_id long, stop int, lap int")
    results = spark.createDataFrame([(1, d, 12) for d in (1, 2, 3)], "race_id long, driver_id long, laps int")
    return lap_times, pit_stops, results


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitions_of_laps_follow_the_files(tables):
    splits = tables[0].rdd.getNumPartitions()
    assert laps.distinct_laps(tables[0]).rdd.getNumPartitions() >= 24 * splits


def test_pace_moves_laps_once(tables):
    above, below = plan(laps.driver_race_pace(*tables[:2])).split("ShuffledHashJoin")
    lap_side = [line for line in below.splitlines() if line.lstrip().startswith(":")]
    assert "Exchange" not in above
    assert sum("Exchange" in line for line in lap_side) == 1


def test_slow_laps_are_found_where_they_are(tables):
    slow = laps.lap_time_outliers(tables[0], factor=1.0001)
    assert "SortMergeJoin" not in plan(slow)
    assert {r.driver_id for r in slow.collect()} == {2, 3}


def test_slowed_phases_shuffle_laps_once(spark, tables):
    slowed = tables[0].withColumn("milliseconds", F.when(F.col("lap").between(5, 6), 150000).otherwise(F.col("milliseconds")))
    periods = laps.safety_car_periods(slowed, slowed.limit(0))
    assert [(r.period, r.start_lap, r.end_lap, r.drivers) for r in periods.collect()] == [(1, 5, 6, 3)]
    races = laps.safety_car_periods(slowed, slowed).where("session = 'race'")
    races.collect()
    moved = [line for line in plan(races).split("Initial Plan")[0].splitlines() if "REPARTITION_BY_NUM" in line]
    assert sum("ReusedExchange" not in line for line in moved) == 1


def test_stints_are_not_copied_to_every_executor(tables):
    wear = laps.stint_degradation(*tables)
    assert "Broadcast" not in plan(wear)
    assert sorted((r.driver_id, r.stint, r.laps_used) for r in wear.collect()) == [
        (d, stint, n) for d in (1, 2, 3) for stint, n in ((1, 4), (2, 5))
    ]
