"""Driver-career and grid analytics from results, races, drivers and qualifying.

A driver's career is ordered by race date text, then race_id. Windows are
partitioned by driver, so each window task holds one career at a time (bounded by
the races a driver can enter), never a whole season or table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms, race_day
from paddock.operators.frames import one_per_key
from paddock.plans.seasons import season_results


def career_races(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per (driver, race entered): the race's date text and year,
    whether any of the driver's rows there won, and the points scored."""
    return season_results(results, races, "date").groupBy("driver_id", "race_id", "date", "year").agg(
        F.max((F.col("position") == 1).cast("int")).cast("boolean").alias("won"),
        F.sum("points").alias("race_points"),
    )


def _career_order() -> Window:
    return Window.partitionBy("driver_id").orderBy("date", "race_id")


def first_wins(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each winner's first winning race and the number of races entered before it."""
    idx = career_races(results, races).withColumn("before", F.row_number().over(_career_order()) - 1)
    first = idx.where(F.coalesce("won", F.lit(False))).groupBy("driver_id").agg(
        F.min(F.struct("date", "race_id", "year", "before")).alias("w")
    )
    return first.select(
        "driver_id", F.col("w.race_id").alias("race_id"), F.col("w.year").alias("year"),
        F.col("w.before").cast("bigint").alias("races_before"),
    )


def youngest_winners(results: DataFrame, races: DataFrame, drivers: DataFrame, top: int = 10) -> DataFrame:
    """The `top` drivers youngest on the day of their first win (age in days,
    ties by smaller driver_id). The top-k runs as a per-partition top-k merged
    on one task (TakeOrderedAndProject), so only `top` rows per task move."""
    wins = (
        results.where(F.col("position") == 1)
        .select("race_id", "driver_id")
        .join(races.select("race_id", "date"), "race_id")
        .groupBy("driver_id")
        .agg(F.min(F.struct("date", "race_id")).alias("w"))
    )
    aged = wins.join(
        drivers.where(F.col("dob").isNotNull()).select("driver_id", "dob").dropDuplicates(["driver_id"]),
        "driver_id",
    ).select(
        "driver_id", F.col("w.race_id").alias("race_id"), race_day(F.col("w.date")).alias("race_date"), "dob"
    ).withColumn("age_days", F.datediff("race_date", "dob"))
    best = aged.orderBy("age_days", "driver_id").limit(top)
    return best.select(
        F.row_number().over(Window.orderBy("age_days", "driver_id")).alias("place"),
        "driver_id", "race_id", "race_date", "age_days",
    )


def driver_career_summary(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Starts, wins, podiums, poles, fastest laps, points and first and last
    season per driver found in results (known to races or not).

    Two-stage aggregation (per driver and race, then per driver) counts distinct
    races without a multi-way distinct-aggregate expansion."""
    pos = F.col("position")
    per_race = (
        one_per_key(results, "result_id")
        .join(races.select("race_id", "year"), "race_id", "left")
        .groupBy("driver_id", "race_id")
        .agg(
            F.max((pos == 1).cast("int")).alias("won"),
            F.max(pos.between(1, 3).cast("int")).alias("podium"),
            F.max((F.col("rank") == 1).cast("int")).alias("fastest"),
            F.sum("points").alias("points"),
            F.first("year", ignorenulls=True).alias("year"),
        )
    )
    career = per_race.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("won") == 1).alias("wins"),
        F.count_if(F.col("podium") == 1).alias("podiums"),
        F.count_if(F.col("fastest") == 1).alias("fastest_laps"),
        F.sum("points").alias("points"),
        F.min("year").alias("first_season"),
        F.max("year").alias("last_season"),
    )
    poles = (
        qualifying.where(F.col("position") == 1)
        .groupBy("driver_id")
        .agg(F.count_distinct("race_id").alias("poles"))
    )
    return career.join(poles, "driver_id", "left").select(
        "driver_id", "starts", "wins", "podiums",
        F.coalesce("poles", F.lit(0)).alias("poles"),
        "fastest_laps", "points", "first_season", "last_season",
    )


def longest_win_streak(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each winner's longest run of consecutive races entered that were all
    wins, with the first and last race of the earliest such run (gaps and
    islands over the career order)."""
    career = career_races(results, races).withColumn("idx", F.row_number().over(_career_order()))
    won = career.where(F.coalesce("won", F.lit(False)))
    islands = won.withColumn(
        "island", F.col("idx") - F.row_number().over(Window.partitionBy("driver_id").orderBy("idx"))
    ).groupBy("driver_id", "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct("idx", "race_id")).alias("start"),
        F.max(F.struct("idx", "race_id")).alias("end"),
    )
    best = islands.groupBy("driver_id").agg(
        F.max(F.struct("length", (-F.col("start.idx")).alias("neg_start"), "start", "end")).alias("b")
    )
    return best.select(
        "driver_id",
        F.col("b.length").alias("longest_streak"),
        F.col("b.start.race_id").alias("streak_start_race_id"),
        F.col("b.end.race_id").alias("streak_end_race_id"),
    )


def driver_team_spells(results: DataFrame, races: DataFrame) -> DataFrame:
    """Unbroken runs of a driver's entries with the same constructor; entries are
    (race, constructor) pairs ordered by date text, race_id, constructor_id."""
    entries = (
        season_results(results, races, "date")
        .select("driver_id", "race_id", "constructor_id", "date")
        .dropDuplicates(["driver_id", "race_id", "constructor_id"])
    )
    order = Window.partitionBy("driver_id").orderBy("date", "race_id", "constructor_id")
    runs = entries.withColumn("idx", F.row_number().over(order)).withColumn(
        "island",
        F.col("idx") - F.row_number().over(
            Window.partitionBy("driver_id", "constructor_id").orderBy("idx")
        ),
    ).groupBy("driver_id", "constructor_id", "island").agg(
        F.min(F.struct("idx", "race_id", "date")).alias("first"),
        F.max(F.struct("idx", "race_id", "date")).alias("last"),
        F.count(F.lit(1)).alias("races"),
    )
    return runs.select(
        "driver_id",
        F.row_number().over(Window.partitionBy("driver_id").orderBy("first.idx")).alias("spell"),
        "constructor_id",
        F.col("first.race_id").alias("first_race_id"),
        F.col("last.race_id").alias("last_race_id"),
        race_day(F.col("first.date")).alias("first_date"),
        race_day(F.col("last.date")).alias("last_date"),
        "races",
    )


def rolling_form(results: DataFrame, races: DataFrame, window_races: int = 5) -> DataFrame:
    """Points over each driver's last `window_races` races entered (this one
    included), across seasons."""
    w = _career_order().rowsBetween(-(window_races - 1), Window.currentRow)
    return career_races(results, races).select(
        "driver_id", "race_id", "race_points",
        F.sum("race_points").over(w).alias("window_points"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_races"),
    )


def grid_to_finish(results: DataFrame) -> DataFrame:
    """Places gained from grid to finish for classified entries that did not
    start from the pit lane (grid 0)."""
    return (
        one_per_key(results, "result_id")
        .where(F.col("position").isNotNull() & (F.col("grid") != 0))
        .select(
            "result_id", "race_id", "driver_id", "grid", "position",
            (F.col("grid") - F.col("position")).alias("places_gained"),
        )
    )


def grid_penalties(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying position beside the grid slot actually taken; places_lost is
    positive for a drop, negative for a gain, NULL for a pit-lane start or no
    result."""
    quali = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualifying_position"))
    grid = results.groupBy("race_id", "driver_id").agg(F.min("grid").alias("grid"))
    g = F.col("grid")
    return quali.join(grid, ["race_id", "driver_id"], "left").select(
        "race_id", "driver_id", "qualifying_position", "grid",
        (g == 0).alias("pit_lane_start"),
        F.when(g > 0, g - F.col("qualifying_position")).alias("places_lost"),
    )


def pole_to_win(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, pole races and how many the pole sitter won."""
    poles = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    winners = results.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    converted = poles.join(winners, ["race_id", "driver_id"], "left_semi").select("race_id").distinct()
    return (
        poles.select("race_id").distinct()
        .join(races.select("race_id", "year"), "race_id")
        .join(converted.withColumn("won", F.lit(1)), "race_id", "left")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("pole_races"), F.count("won").alias("pole_wins"))
        .withColumn("conversion", F.col("pole_wins") / F.col("pole_races"))
    )


def wins_by_grid_slot(results: DataFrame) -> DataFrame:
    """Starts, wins and win rate per starting grid slot (0 = pit lane)."""
    return (
        one_per_key(results, "result_id")
        .groupBy("grid")
        .agg(F.count(F.lit(1)).alias("starts"), F.count_if(F.col("position") == 1).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("starts"))
    )


def qualifying_best_lap(qualifying: DataFrame) -> DataFrame:
    """Best counted session time per qualifying entry and its gap to pole.
    Only exact 'm:ss.SSS' text counts; '\\N', empty and NULL do not."""
    q = one_per_key(qualifying, "qualify_id").select(
        "qualify_id", "race_id", "driver_id",
        *[lap_time_ms(F.col(s)).alias(s) for s in ("q1", "q2", "q3")],
    )
    best = F.least("q1", "q2", "q3")
    session = (
        F.when(F.col("q3") == F.col("best_ms"), "q3")
        .when(F.col("q2") == F.col("best_ms"), "q2")
        .when(F.col("q1") == F.col("best_ms"), "q1")
    )
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return q.withColumn("best_ms", best).select(
        "qualify_id", "race_id", "driver_id", "best_ms",
        session.alias("best_session"),
        (F.col("best_ms") - pole).alias("gap_to_pole_ms"),
    )
