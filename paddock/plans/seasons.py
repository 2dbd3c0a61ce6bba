"""Season-level analytics keyed by ids: standings, progressions, leaders.

Inputs are the raw tables. Results are counted once per result_id (repeated
deliveries are exact copies) and results of races missing from `races` are left
out. Every plan is a chain of aggregates and windows; windows partitioned by
season only ever see rows that were already aggregated per driver or race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import race_day
from paddock.operators.frames import one_per_key, with_race_year, with_rank

# Default alternative points scale for rescoring: points for positions 1..8.
RESCORE_SCALE = (10, 8, 6, 5, 4, 3, 2, 1)


def season_results(results: DataFrame, races: DataFrame, *race_cols: str) -> DataFrame:
    """Results counted once per result_id, with the season of a known race."""
    return with_race_year(one_per_key(results, "result_id"), races, *race_cols)


def driver_standings_by_id(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins, constructors raced for and rank per (year, driver_id)."""
    totals = season_results(results, races).groupBy("year", "driver_id").agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_distinct("constructor_id").alias("constructors"),
    )
    return with_rank(totals, ["year"], ["total_points", "wins"])


def constructor_standings_by_id(results: DataFrame, races: DataFrame) -> DataFrame:
    """Points, wins, distinct drivers and rank per (year, constructor_id)."""
    totals = season_results(results, races).groupBy("year", "constructor_id").agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_distinct("driver_id").alias("drivers"),
    )
    return with_rank(totals, ["year"], ["total_points", "wins"])


def rescore_standings(results: DataFrame, races: DataFrame,
                      scale: tuple[float, ...] = RESCORE_SCALE) -> DataFrame:
    """Driver standings by id under another points scale. A row scores by its
    position alone (shared drives are not halved); other positions score 0."""
    table = F.array(*[F.lit(float(p)) for p in scale])
    pos = F.col("position")
    new_points = F.when(pos.between(1, len(scale)), F.element_at(table, pos)).otherwise(F.lit(0.0))
    totals = season_results(results, races).groupBy("year", "driver_id").agg(
        F.sum(new_points).alias("points"),
        F.count_if(pos == 1).alias("wins"),
    )
    return with_rank(totals, ["year"], ["points", "wins"])


def _race_points(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per (driver, race entered) with the race's points summed."""
    return season_results(results, races, "date").groupBy("year", "date", "race_id", "driver_id").agg(
        F.sum("points").alias("race_points")
    )


def standings_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Cumulative season points of each driver after every race entered, races
    ordered by date text then race_id."""
    w = (
        Window.partitionBy("year", "driver_id")
        .orderBy("date", "race_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _race_points(results, races).select(
        "year", "race_id", "driver_id", "race_points",
        F.sum("race_points").over(w).alias("cumulative_points"),
        F.count(F.lit(1)).over(w).alias("races_so_far"),
    )


def championship_leader_by_date(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season leader by driver id after each race date, with the lead margin.
    Dates before the season's first entry have no row.

    Points never decrease, so a driver's current total is the largest of their
    running totals so far, and the leader after date d is the running maximum of
    (total, -driver_id) over all drivers' totals up to d. The runner-up needs the
    best total of anyone but the leader: within a run of dates led by the same
    driver L, that is the larger of (a) the leader's total just before the run
    began, held by a different driver, and (b) the running maximum of other
    drivers' totals inside the run. Every step is a window or an aggregate over
    per-driver or per-date rows, so no per-date copy of the field is built."""
    per_day = (
        season_results(results, races, "date")
        .groupBy("year", "date", "driver_id")
        .agg(F.sum("points").alias("day_points"))
    )
    by_driver = Window.partitionBy("year", "driver_id").orderBy("date")
    totals = per_day.select(
        "year", "date", "driver_id",
        F.sum("day_points").over(by_driver.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        (F.row_number().over(by_driver) == 1).alias("first_entry"),
    )
    dates = totals.groupBy("year", "date").agg(
        F.max(F.struct(F.col("total"), (-F.col("driver_id")).alias("neg_id"))).alias("best"),
        F.count_if("first_entry").alias("newcomers"),
    )
    # A race date without results keeps the leader of the dates before it.
    race_dates = races.where(F.col("date").isNotNull()).select("year", "date").distinct()
    dates = race_dates.join(dates, ["year", "date"], "left")
    by_date = Window.partitionBy("year").orderBy("date")
    upto = by_date.rowsBetween(Window.unboundedPreceding, 0)
    leaders = dates.select(
        "year", "date",
        F.max("best").over(upto).alias("lead"),
        F.sum("newcomers").over(upto).alias("entered"),
    ).where("lead IS NOT NULL").select(
        "year", "date", "entered",
        (-F.col("lead.neg_id")).alias("leader_driver_id"),
        F.col("lead.total").alias("leader_points"),
    )
    prev_leader = F.lag("leader_driver_id").over(by_date)
    runs = (
        leaders.withColumn("before", F.lag("leader_points").over(by_date))
        .withColumn("new_run", F.coalesce(prev_leader != F.col("leader_driver_id"), F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new_run").over(upto))
        .withColumn(
            "run_base",
            F.first("before").over(Window.partitionBy("year", "run").orderBy("date")),
        )
    )
    others = (
        totals.join(runs.select("year", "date", "run", "leader_driver_id"), ["year", "date"])
        .where(F.col("driver_id") != F.col("leader_driver_id"))
        .groupBy("year", "date")
        .agg(F.max("total").alias("other_best"))
    )
    in_run = Window.partitionBy("year", "run").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        runs.join(others, ["year", "date"], "left")
        .withColumn("runner_up", F.greatest(F.col("run_base"), F.max("other_best").over(in_run)))
        .select(
            "year",
            race_day(F.col("date")).alias("race_date"),
            "leader_driver_id",
            "leader_points",
            F.when(F.col("entered") > 1, F.col("leader_points") - F.col("runner_up")).alias("margin"),
        )
    )


def championship_clinch(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, the first race date after which the eventual champion (the
    by-id points leader after the last date) could no longer be caught: they
    lead and their margin exceeds the most points any one entry could still
    score, taken as the sum over the remaining races of the largest points
    awarded to a single entry in each. NULL clinch date when the title was only
    settled by a tie-break."""
    leaders = championship_leader_by_date(results, races)
    race_max = (
        season_results(results, races, "date")
        .groupBy("year", "race_id", "date")
        .agg(F.max("points").alias("race_max"))
        .groupBy("year", "date")
        .agg(F.sum("race_max").alias("day_max"), F.count(F.lit(1)).alias("day_races"))
    )
    later = Window.partitionBy("year").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = race_max.select(
        "year", race_day(F.col("date")).alias("race_date"),
        F.coalesce(F.sum("day_max").over(later), F.lit(0.0)).alias("points_remaining"),
        F.coalesce(F.sum("day_races").over(later), F.lit(0)).alias("races_remaining"),
    )
    final = Window.partitionBy("year").orderBy(F.col("race_date").desc())
    table = leaders.join(remaining, ["year", "race_date"]).withColumn(
        "champion_driver_id", F.first("leader_driver_id").over(final)
    )
    safe = (F.col("leader_driver_id") == F.col("champion_driver_id")) & (
        F.coalesce(F.col("margin"), F.col("leader_points")) > F.col("points_remaining")
    )
    return table.groupBy("year", "champion_driver_id").agg(
        F.min(F.when(safe, F.struct("race_date", "races_remaining", "margin", "points_remaining"))).alias("c")
    ).select(
        "year", "champion_driver_id",
        F.col("c.race_date").alias("clinch_date"),
        F.col("c.races_remaining").alias("races_remaining"),
        F.col("c.margin").alias("margin"),
        F.col("c.points_remaining").alias("points_remaining"),
    )


def points_by_nationality_rollup(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points and distinct drivers by (year, nationality), with season subtotals
    and a grand total from one ROLLUP; `level` tells a subtotal from a group
    whose nationality is NULL."""
    rows = season_results(results, races).join(
        drivers.select("driver_id", "nationality").dropDuplicates(["driver_id"]), "driver_id"
    )
    level = F.grouping_id()
    return rows.rollup("year", "nationality").agg(
        level.alias("g"),
        F.sum("points").alias("points"),
        F.count_distinct("driver_id").alias("drivers"),
    ).select(
        F.when(F.col("g") == 0, "detail").when(F.col("g") == 1, "year").otherwise("all").alias("level"),
        "year", "nationality", "points", "drivers",
    )


def season_points_grid(results: DataFrame, races: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """Each driver's points per round of each season as a wide table: one row
    per (year, driver_id), one column per round (`round_<n>`, NULL when the
    driver did not score an entry that round) and the season total.

    The pivot values are the distinct round numbers, a short list bounded by
    the calendar; passing them avoids the extra pass Spark makes to find them."""
    rows = season_results(results, races, "round")
    if rounds is None:
        rounds = sorted(r["round"] for r in rows.select("round").distinct().collect())
    grid = rows.groupBy("year", "driver_id").pivot("round", rounds).agg(F.sum("points"))
    totals = rows.groupBy("year", "driver_id").agg(F.sum("points").alias("total_points"))
    renamed = grid.select(
        "year", "driver_id", *[F.col(f"`{r}`").alias(f"round_{r}") for r in rounds]
    )
    return renamed.join(totals, ["year", "driver_id"])


def race_calendar(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each season's races in date order (then race_id) with circuit names."""
    names = circuits.select("circuit_id", F.col("name").alias("circuit_name")).dropDuplicates(["circuit_id"])
    w = Window.partitionBy("year").orderBy("race_date", "race_id")
    return (
        races.select("race_id", "year", "round", "name", "circuit_id", race_day(F.col("date")).alias("race_date"))
        .join(names, "circuit_id", "left")
        .select(
            "race_id", "year", "round", "name", "race_date", "circuit_name",
            F.row_number().over(w).alias("calendar_index"),
        )
    )


def race_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """Entrants, finishers, winner, winner's laps and points per race in races."""
    pos = F.col("position")
    per_race = one_per_key(results, "result_id").groupBy("race_id").agg(
        F.count_distinct("driver_id").alias("entrants"),
        F.count_distinct(F.when(pos.isNotNull(), F.col("driver_id"))).alias("finishers"),
        F.min(F.when(pos == 1, F.struct("driver_id", "laps"))).alias("winner"),
        F.sum("points").alias("points_awarded"),
    )
    return races.select("race_id", "year", "name").join(per_race, "race_id", "left").select(
        "race_id", "year", "name",
        F.coalesce("entrants", F.lit(0)).alias("entrants"),
        F.coalesce("finishers", F.lit(0)).alias("finishers"),
        F.col("winner.driver_id").alias("winner_driver_id"),
        F.col("winner.laps").alias("winner_laps"),
        F.coalesce("points_awarded", F.lit(0.0)).alias("points_awarded"),
    )


def circuit_statistics(circuits: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Races hosted, first and last season and distinct winners per circuit."""
    hosted = races.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("races_hosted"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    winners = (
        results.where(F.col("position") == 1)
        .select("race_id", "driver_id")
        .join(races.select("race_id", "circuit_id"), "race_id")
        .groupBy("circuit_id")
        .agg(F.count_distinct("driver_id").alias("distinct_winners"))
    )
    return (
        circuits.select("circuit_id", "name").dropDuplicates(["circuit_id"])
        .join(hosted, "circuit_id", "left")
        .join(winners, "circuit_id", "left")
        .select(
            "circuit_id", "name",
            F.coalesce("races_hosted", F.lit(0)).alias("races_hosted"),
            "first_year", "last_year",
            F.coalesce("distinct_winners", F.lit(0)).alias("distinct_winners"),
        )
    )


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Entries, classified finishes and retirement rate per (year, constructor)."""
    return season_results(results, races).groupBy("year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("position").alias("finishes"),
    ).withColumn("retirement_rate", (F.col("entries") - F.col("finishes")) / F.col("entries"))


def approx_distinct_drivers(results: DataFrame, lap_times: DataFrame, races: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct drivers per season in results and in
    lap times (relative standard deviation `rsd`, 1% by default). Sketches
    merge map-side, so no driver id list is ever shuffled or held whole."""
    seasons = races.select("race_id", "year")
    entered = results.join(seasons, "race_id").groupBy("year").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers_est")
    )
    timed = lap_times.join(seasons, "race_id").groupBy("year").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("timed_est")
    )
    return entered.join(timed, "year", "left").select(
        "year", "drivers_est", F.coalesce("timed_est", F.lit(0.0)).alias("timed_est")
    )


def constructor_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's points and share of all points scored in its season (by
    constructor id, results counted once; NULL share for a pointless season).
    The season total is a window sum over already aggregated team rows."""
    teams = season_results(results, races).groupBy("year", "constructor_id").agg(
        F.sum("points").alias("points")
    )
    season_total = F.sum("points").over(Window.partitionBy("year"))
    return teams.select(
        "year", "constructor_id", "points", season_total.alias("season_points"),
    ).withColumn(
        "share", F.when(F.col("season_points") != 0, F.col("points") / F.col("season_points"))
    )
