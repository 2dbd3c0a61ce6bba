"""Pit stop analytics. A stop is a distinct (race_id, driver_id, stop)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import duration_ms
from paddock.operators.frames import one_per_key

STOP_KEY = ("race_id", "driver_id", "stop")


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, drivers stopping, mean and fastest stop (with its driver) per race."""
    ms = F.col("milliseconds")
    stops = one_per_key(pit_stops, *STOP_KEY)
    return stops.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("driver_id").alias("drivers"),
        F.avg(ms).alias("mean_ms"),
        F.min(F.when(ms.isNotNull(), F.struct(ms, F.col("driver_id"), F.col("stop")))).alias("f"),
    ).select(
        "race_id", "stops", "drivers", "mean_ms",
        F.col("f.milliseconds").alias("fastest_ms"),
        F.col("f.driver_id").alias("fastest_driver_id"),
    )


def fastest_pit_stops_by_season(pit_stops: DataFrame, races: DataFrame, top: int = 3) -> DataFrame:
    """The `top` fastest stops of every season. The rank filter lets Spark
    insert a partial per-partition top-k before the shuffle on year, so a
    season's stops are never sorted in one task."""
    stops = one_per_key(pit_stops.where(F.col("milliseconds").isNotNull()), *STOP_KEY).join(
        races.select("race_id", "year"), "race_id"
    )
    w = Window.partitionBy("year").orderBy("milliseconds", "race_id", "driver_id", "stop")
    return (
        stops.withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= top)
        .select("year", "place", "race_id", "driver_id", "stop", "milliseconds")
    )


def pit_duration_to_ms(pit_stops: DataFrame) -> DataFrame:
    """Duration text in both delivered forms parsed to milliseconds and checked
    against the stored value."""
    parsed = duration_ms(F.col("duration"))
    return one_per_key(pit_stops, *STOP_KEY).select(
        "race_id", "driver_id", "stop", parsed.alias("duration_ms"), "milliseconds",
        (parsed == F.col("milliseconds")).alias("agrees"),
    )


def pit_stop_position_cost(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Places each stop cost: the recorded position on the lap after the stop
    minus the one on the lap before it (NULL when either lap or its position is
    missing), beside the stop's duration in milliseconds.

    Each stop looks for both neighbouring laps in one join, so the lap table is
    read and shuffled once; repeated laps agree and fall together in the maximum."""
    stops = one_per_key(pit_stops, *STOP_KEY).select("race_id", "driver_id", "stop", "lap", "milliseconds")
    neighbours = stops.withColumn("near", F.explode(F.array(F.col("lap") - 1, F.col("lap") + 1)))
    laps = lap_times.where(F.col("position").isNotNull()).select(
        "race_id", "driver_id", F.col("lap").alias("near"), "position"
    )
    return (
        neighbours.join(laps, ["race_id", "driver_id", "near"], "left")
        .groupBy("race_id", "driver_id", "stop", "lap", "milliseconds")
        .agg(
            F.max(F.when(F.col("near") < F.col("lap"), F.col("position"))).alias("position_before"),
            F.max(F.when(F.col("near") > F.col("lap"), F.col("position"))).alias("position_after"),
        )
        .withColumn("places_lost", F.col("position_after") - F.col("position_before"))
    )


def undercut_attempts(pit_stops: DataFrame, lap_times: DataFrame, within: int = 5) -> DataFrame:
    """Stops made up to `within` laps before the car ahead stopped, and whether they won the place.

    The rival is the driver one position ahead on the lap before the stop (the
    smallest driver_id if several are). `won` compares both positions on the lap
    after the rival's stop and is NULL if one is missing."""
    stops = pit_stops.select("race_id", "driver_id", F.col("lap").alias("stop_lap")).distinct()
    places = one_per_key(lap_times, "race_id", "driver_id", "lap").where(F.col("position").isNotNull()).select(
        "race_id", "driver_id", "lap", "position"
    )
    own = stops.withColumn("lap", F.col("stop_lap") - 1).join(places, ["race_id", "driver_id", "lap"])
    ahead = places.select("race_id", "lap", (F.col("position") + 1).alias("position"), F.col("driver_id").alias("rival_driver_id"))
    rivals = own.join(ahead, ["race_id", "lap", "position"]).groupBy("race_id", "driver_id", "stop_lap").agg(
        F.min("rival_driver_id").alias("rival_driver_id")
    )
    # The rival's first stop from the driver's own on; on the same lap it is no attempt.
    later = stops.select("race_id", F.col("driver_id").alias("rival_driver_id"), F.col("stop_lap").alias("rival_stop_lap"))
    attempts = rivals.join(later, ["race_id", "rival_driver_id"]).where(
        F.col("rival_stop_lap").between(F.col("stop_lap"), F.col("stop_lap") + within)
    ).groupBy("race_id", "driver_id", "stop_lap", "rival_driver_id").agg(F.min("rival_stop_lap").alias("rival_stop_lap"))
    attempts = attempts.where(F.col("rival_stop_lap") > F.col("stop_lap")).withColumn("lap", F.col("rival_stop_lap") + 1)
    for driver, place in (("driver_id", "own_place"), ("rival_driver_id", "rival_place")):
        after = places.select("race_id", F.col("driver_id").alias(driver), "lap", F.col("position").alias(place))
        attempts = attempts.join(after, ["race_id", driver, "lap"], "left")
    return attempts.select(
        "race_id", "driver_id", "stop_lap", "rival_driver_id", "rival_stop_lap",
        (F.col("own_place") < F.col("rival_place")).alias("won"),
    )
