"""Lap-level analytics over lap_times (the largest table) and pit stops.

Repeated lap rows are exact copies of one (race_id, driver_id, lap) and are
counted once. Per-driver windows are partitioned by (race_id, driver_id) and
per-lap windows by (race_id, lap), so the endurance race, which holds a large
share of all laps, is spread over many window partitions instead of one.
Per-race aggregates (medians, quantiles) use partial aggregation, so only one
compact buffer per race and task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms

LAP_KEY = ("race_id", "driver_id", "lap")


def lap_partitions(lap_times: DataFrame) -> int:
    """Partitions for a shuffle of the given stored laps: 24 for each split of their files.

    Laps take so few bytes in a file and in a shuffle that partitions sized by
    bytes hold millions of them, and a task that sorts them needs gigabytes.
    There are never fewer than in other shuffles; a join would else move the
    laps again, to match the side with more."""
    usual = int(lap_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, 24 * lap_times.rdd.getNumPartitions())


def distinct_laps(lap_times: DataFrame, *spread_by: str) -> DataFrame:
    """One row per (race_id, driver_id, lap).

    Rows are hash-partitioned by (race_id, driver_id), or the given part of the
    key, before the copies are dropped. That one shuffle also satisfies every
    later window or aggregate over these columns, which would otherwise shuffle
    the lap table a second time, and it spreads the endurance race over its many
    drivers."""
    return lap_times.repartition(lap_partitions(lap_times), *(spread_by or ("race_id", "driver_id"))).dropDuplicates(list(LAP_KEY))


def cumulative_laps(lap_times: DataFrame) -> DataFrame:
    """Each distinct lap with the driver's elapsed time after it: the sum of
    laps 1..lap, NULL if any of those laps is missing or has no milliseconds."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lap, ms = F.col("lap"), F.col("milliseconds")
    counted = (lap >= 1) & ms.isNotNull()
    total = F.sum(F.when(lap >= 1, ms).cast("bigint")).over(w)
    complete = F.count_if(counted).over(w) == lap
    return distinct_laps(lap_times).withColumn("cumulative_ms", F.when(complete, total))


def lap_chart_positions(lap_times: DataFrame) -> DataFrame:
    """Running order after every lap rebuilt from elapsed times, beside the
    recorded position; equal elapsed times share a place.

    Drivers are ranked among those within the same second, and the number of
    drivers in earlier seconds is added. So a lap with a very large field is
    spread over many windows, and only its counts per second meet in one."""
    cum = cumulative_laps(lap_times).withColumn("second", F.expr("cumulative_ms div 1000"))
    earlier = Window.partitionBy("in_race", "on_lap").orderBy("in_second").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        cum.where(F.col("second").isNotNull())
        .groupBy(F.col("race_id").alias("in_race"), F.col("lap").alias("on_lap"), F.col("second").alias("in_second"))
        .agg(F.count(F.lit(1)).alias("drivers"))
        .select("in_race", "on_lap", "in_second", F.coalesce(F.sum("drivers").over(earlier), F.lit(0)).alias("ahead"))
    )
    same_second = F.col("race_id").eqNullSafe(F.col("in_race")) & (F.col("lap") == F.col("on_lap")) & (
        F.col("second") == F.col("in_second")
    )
    # Laps without an elapsed time get no place; the driver in their key keeps them from meeting in one window.
    untimed = F.when(F.col("second").isNull(), F.col("driver_id"))
    w = Window.partitionBy("race_id", "lap", "second", untimed).orderBy("cumulative_ms")
    return cum.join(ahead, same_second, "left").select(
        "race_id", "driver_id", "lap", "cumulative_ms",
        (F.col("ahead") + F.rank().over(w)).cast("int").alias("computed_position"),
        F.col("position").alias("recorded_position"),
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Gap in milliseconds to the race leader at the end of every lap.

    The leaders' times are a small aggregate joined back, so the field of one
    lap, however large, never has to meet in one task."""
    cum = cumulative_laps(lap_times).where(F.col("cumulative_ms").isNotNull())
    leaders = cum.groupBy(F.col("race_id").alias("in_race"), F.col("lap").alias("on_lap")).agg(
        F.min("cumulative_ms").alias("leader_ms")
    )
    same_lap = F.col("race_id").eqNullSafe(F.col("in_race")) & (F.col("lap") == F.col("on_lap"))
    return cum.join(leaders, same_lap).select(
        "race_id", "driver_id", "lap", "cumulative_ms", (F.col("cumulative_ms") - F.col("leader_ms")).alias("gap_ms")
    )


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Laps led per driver and race from recorded positions."""
    led = distinct_laps(lap_times.where(F.col("position") == 1))
    return led.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps_led"),
        F.min("lap").alias("first_lap_led"),
        F.max("lap").alias("last_lap_led"),
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost between consecutive laps n-1 and n that both have
    a recorded position."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    laps = distinct_laps(lap_times).withColumns(
        {"prev_lap": F.lag("lap").over(w), "prev_pos": F.lag("position").over(w)}
    )
    pair = (F.col("prev_lap") == F.col("lap") - 1) & F.col("prev_pos").isNotNull() & F.col("position").isNotNull()
    delta = F.when(pair, F.col("prev_pos") - F.col("position"))
    return laps.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.greatest(delta, F.lit(0))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.greatest(-delta, F.lit(0))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def clean_laps(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Distinct timed laps that are not lap 1, not a lap on which the driver
    stopped and not the lap after a stop.

    A driver's few stops meet the laps as one list, so the laps stay where the
    removal of copies has put them."""
    stops = pit_stops.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("stops"))
    stopped = F.array_contains("stops", F.col("lap")) | F.array_contains("stops", F.col("lap") - 1)
    return (
        distinct_laps(lap_times.where(F.col("milliseconds").isNotNull() & (F.col("lap") != 1)))
        .join(stops.hint("shuffle_hash"), ["race_id", "driver_id"], "left")
        .where(~F.coalesce(stopped, F.lit(False)))
        .drop("stops")
    )


def driver_race_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Median and best clean lap per driver and race."""
    return clean_laps(lap_times, pit_stops).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.median("milliseconds").alias("median_ms"),
        F.min("milliseconds").alias("best_ms"),
    )


def lap_time_outliers(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than `factor` times their race's median lap (lap 1 excluded
    from the median but not from the check).

    Repeats are removed before the medians are taken, and afterwards only from
    the few slow laps. The medians, one row a race, go to the laps, so the lap
    table is shuffled once and the endurance race is never sorted in one task."""
    medians = (
        distinct_laps(lap_times.where((F.col("lap") != 1) & F.col("milliseconds").isNotNull()))
        .groupBy("race_id")
        .agg(F.median("milliseconds").alias("race_median_ms"))
    )
    return (
        lap_times.join(F.broadcast(medians), "race_id")
        .where(F.col("milliseconds") > factor * F.col("race_median_ms"))
        .dropDuplicates(list(LAP_KEY))
        .select(
            "race_id", "driver_id", "lap", "milliseconds", "race_median_ms",
            (F.col("milliseconds") / F.col("race_median_ms")).alias("ratio"),
        )
    )


def lap_time_text_to_ms(lap_times: DataFrame) -> DataFrame:
    """Lap time text parsed to milliseconds and checked against the stored value."""
    parsed = lap_time_ms(F.col("time"))
    return distinct_laps(lap_times).select(
        "race_id", "driver_id", "lap", parsed.alias("parsed_ms"), "milliseconds",
        (parsed == F.col("milliseconds")).alias("agrees"),
    )


def circuit_lap_record(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest timed race lap at each circuit and who set it; ties go to the
    earlier race date text, then smaller race_id, driver_id and lap. A min over
    a struct merges map-side, so the hot race adds no shuffle weight."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "circuit_id", "date", "year"), "race_id"
    )
    best = laps.groupBy("circuit_id").agg(
        F.min(F.struct("milliseconds", "date", "race_id", "driver_id", "lap", "year")).alias("r")
    )
    return best.select(
        "circuit_id",
        F.col("r.milliseconds").alias("milliseconds"),
        F.col("r.race_id").alias("race_id"),
        F.col("r.driver_id").alias("driver_id"),
        F.col("r.lap").alias("lap"),
        F.col("r.year").alias("year"),
    )


def stint_lengths(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Stints between pit stops for every (race, driver) with a stop and a
    result: boundaries are the distinct stop laps below the final lap."""
    final = results.groupBy("race_id", "driver_id").agg(F.max("laps").alias("final_lap"))
    stops = pit_stops.groupBy("race_id", "driver_id").agg(F.sort_array(F.collect_set("lap")).alias("stops"))
    pairs = stops.join(final.hint("merge"), ["race_id", "driver_id"]).where(F.col("final_lap") > 0)
    ends = F.concat(F.filter("stops", lambda lap: lap < F.col("final_lap")), F.array("final_lap"))
    return pairs.withColumn("ends", ends).select("race_id", "driver_id", "ends", F.posexplode("ends").alias("before", "end_lap")).select(
        "race_id", "driver_id", (F.col("before") + 1).alias("stint"),
        F.when(F.col("before") == 0, 1).otherwise(F.expr("ends[before - 1]") + 1).alias("start_lap"), "end_lap",
    ).withColumn("laps", F.col("end_lap") - F.col("start_lap") + 1)


def stint_wear(lap_times: DataFrame, pit_stops: DataFrame, results: DataFrame, min_laps: int = 3) -> DataFrame:
    """Least-squares slope of clean lap time against lap number per stint, with
    the stint's first lap.

    Laps meet stints through an equi-join on (race_id, driver_id) filtered to
    the stint's lap range; a driver's race has only a handful of stints."""
    stints = stint_lengths(pit_stops, results).drop("laps")
    laps = clean_laps(lap_times, pit_stops).select("race_id", "driver_id", "lap", "milliseconds")
    joined = laps.join(stints.hint("shuffle_hash"), ["race_id", "driver_id"]).where(
        F.col("lap").between(F.col("start_lap"), F.col("end_lap"))
    )
    y, x = F.col("milliseconds").cast("double"), F.col("lap").cast("double")
    return (
        joined.groupBy("race_id", "driver_id", "stint", "start_lap")
        .agg(
            F.count(F.lit(1)).alias("laps_used"),
            F.regr_slope(y, x).alias("slope_ms_per_lap"),
            F.regr_intercept(y, x).alias("intercept_ms"),
        )
        .where(F.col("laps_used") >= min_laps)
    )


def stint_degradation(lap_times: DataFrame, pit_stops: DataFrame, results: DataFrame,
                      min_laps: int = 3) -> DataFrame:
    """Least-squares slope of clean lap time against lap number per stint."""
    return stint_wear(lap_times, pit_stops, results, min_laps).drop("start_lap")


def approx_lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile lap time per race from a mergeable
    quantile sketch; rank error at most 1/`accuracy` of the race's laps."""
    laps = distinct_laps(lap_times.where(F.col("milliseconds").isNotNull()))
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy)
    return laps.groupBy("race_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("q")).select(
        "race_id", "laps",
        F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p90_ms"),
        F.col("q")[2].cast("double").alias("p99_ms"),
    )


def safety_car_periods(lap_times: DataFrame, sprint_laps: DataFrame, slowed: float = 1.25) -> DataFrame:
    """Phases in which the whole field was slowed, in races and sprints.

    A lap number is slowed if the field's median time on it is at least `slowed`
    times the typical one, the median over all laps but the first. A period is a
    longest run of such lap numbers; one that nobody has a time for ends it."""
    periods = [
        _slow_periods(laps, slowed).select(F.lit(session).alias("session"), "*")
        for session, laps in (("race", lap_times), ("sprint", sprint_laps))
    ]
    return periods[0].unionByName(periods[1])


def _slow_periods(lap_times: DataFrame, slowed: float) -> DataFrame:
    """The slowed phases of each race. The laps are shuffled once, by race and lap
    number, for both medians and for the drivers: each of these reads the same
    columns and rows, so that Spark can use the shuffled laps again."""
    timed = F.col("milliseconds").isNotNull()
    known = F.col("race_id").isNotNull() & F.col("lap").isNotNull()
    laps = distinct_laps(lap_times.where(timed & known), "race_id", "lap").select(*LAP_KEY, "milliseconds")
    typical = laps.groupBy("race_id").agg(F.median(F.when(F.col("lap") != 1, F.col("milliseconds"))).alias("typical"))
    field = laps.groupBy("race_id", "lap").agg(F.median("milliseconds").alias("field"))
    slow = field.join(typical, "race_id").where(F.col("field") >= F.lit(slowed) * F.col("typical"))
    in_order = Window.partitionBy("race_id").orderBy("lap")
    runs = slow.withColumn("run", F.col("lap") - F.row_number().over(in_order))
    runs = runs.withColumn("period", F.dense_rank().over(Window.partitionBy("race_id").orderBy("run"))).select(
        "race_id", "lap", "period", (F.col("field") / F.col("typical")).alias("slowdown")
    )
    return laps.join(runs, ["race_id", "lap"]).groupBy("race_id", "period").agg(
        F.min("lap").alias("start_lap"), F.max("lap").alias("end_lap"),
        F.count_distinct(F.when(timed, F.col("driver_id"))).alias("drivers"), F.max("slowdown").alias("slowdown"),
    )
