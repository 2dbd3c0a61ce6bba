"""Small DataFrame-to-DataFrame operators used by many jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_audit(df: DataFrame, label: str = "", load_time: dt.datetime | None = None) -> DataFrame:
    """Add the provenance columns: `datasource` (the run's source label) and
    `ingestion_date` (the load instant, one value for every row of the query)."""
    stamp = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
    return df.withColumns({"datasource": F.lit(label), "ingestion_date": stamp})


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key. Repeated deliveries of a key are exact copies, so
    which copy survives does not matter; the shuffle is on the key alone, not on
    every column as a full DISTINCT would be."""
    return df.dropDuplicates(list(keys))


def with_rank(df: DataFrame, partition: list[str], order: list[str]) -> DataFrame:
    """Add `rank`, the competition rank (1, 1, 3) within `partition`, ordered by
    each column descending with NULLs last.

    Rows that tie are counted first, so the window holds one row per distinct
    standing instead of every row of a partition; the ranks are joined back."""
    keys = [*partition, *order]
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ahead = F.coalesce(F.sum("tied").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("tied")).select(
        *[F.col(c).alias(f"_{c}") for c in keys], (ahead + 1).cast("int").alias("rank")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return df.join(places, same).select(*df.columns, "rank")


def exact_median(df: DataFrame, keys: list[str], value: str, name: str, step: int = 1000) -> DataFrame:
    """The exact median of a number per group, the mean of the two middle values
    for an even count; NULLs don't count. Returns `keys` (never NULL) and `name`.

    Values are counted in steps, then singly within the steps that hold the
    middle, so a group of any size is never sorted in one task."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_step", F.floor(F.col("_value") / step))
    before = Window.partitionBy(*keys).orderBy("_step")
    steps = counts.groupBy(*keys, "_step").agg(F.sum("_n").alias("_in_step")).select(
        *keys, "_step", (F.sum("_in_step").over(before) - F.col("_in_step")).alias("_before"),
        F.sum("_in_step").over(before).alias("_upto"), F.sum("_in_step").over(Window.partitionBy(*keys)).alias("_all"),
    )
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = steps.where((F.col("_before") < high) & (F.col("_upto") >= low))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_step").orderBy("_value"))
    placed = counts.join(middle, [*keys, "_step"]).withColumn("_last", upto).withColumn("_first", F.col("_last") - F.col("_n"))
    below, above = (F.max(F.when((F.col("_first") < at) & (F.col("_last") >= at), F.col("_value"))) for at in (low, high))
    return placed.groupBy(*keys).agg(((below + above) / 2).alias(name))


def with_race_year(results: DataFrame, races: DataFrame, *extra: str) -> DataFrame:
    """Attach the season (and other race columns) to rows keyed by race_id;
    rows of races missing from `races` drop out. Races are one row per race_id."""
    cols = ["race_id", "year", *extra]
    return results.join(races.select(*cols), "race_id", "inner")
