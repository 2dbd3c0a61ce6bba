"""Tyre analytics. A set is a distinct (race_id, driver_id, stop); stop 0 is the start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.frames import exact_median, one_per_key
from paddock.plans.laps import stint_wear
from paddock.session import checkpoint_root

SET_KEY = ("race_id", "driver_id", "stop")


def compound_name(compound: Column) -> Column:
    """A compound in lower case without outer spaces; `unknown` if it is missing or blank."""
    tidy = F.lower(F.trim(compound))
    return F.when(tidy != "", tidy).otherwise("unknown")


def compound_wear(tyres: DataFrame, pit_stops: DataFrame, lap_times: DataFrame, results: DataFrame,
                  races: DataFrame) -> DataFrame:
    """Stints, their laps and the median rise of lap times over a stint, per season and compound.

    A stint runs on the set fitted at the stop on the lap before it began (the
    last one, if there were several), the first stint on the set of the start.
    Stints whose set isn't known count as `unknown`."""
    wear = stint_wear(lap_times, pit_stops, results).withColumn("lap", F.col("start_lap") - 1)
    last_stop = pit_stops.groupBy("race_id", "driver_id", "lap").agg(F.max("stop").alias("made"))
    # These tables are small in their files only, so none is to be copied to every executor.
    fitted = wear.join(last_stop.hint("merge"), ["race_id", "driver_id", "lap"], "left").withColumn(
        "stop", F.when(F.col("stint") == 1, 0).otherwise(F.col("made"))
    )
    sets = one_per_key(tyres, *SET_KEY).select(*SET_KEY, "compound")
    stints = fitted.join(sets.hint("merge"), list(SET_KEY), "left").join(races.select("race_id", "year"), "race_id").select(
        "year", compound_name(F.col("compound")).alias("compound"), "laps_used", "slope_ms_per_lap"
    )
    # Counts and medians each read the stints, so these are kept instead of fitted to the laps again.
    checkpoint_root(stints.sparkSession)
    stints, keys = stints.checkpoint(), ["year", "compound"]
    totals = stints.groupBy(*keys).agg(F.count(F.lit(1)).alias("stints"), F.sum("laps_used").alias("laps_used"))
    return totals.join(exact_median(stints, keys, "slope_ms_per_lap", "median_slope", step=10), keys)
