"""The eleven tables of the pipeline kept by season, so that a delivery renews only the seasons it brings.

Below the store's folder lie

    <table>/part=<id>/race_year=<season>   the rows, one part for each table of a delivery
    journal                                one line for each part that is written in full
    published                              one line for each delivery of which every table is written

A season's rows are those of the latest published delivery that brought it. All tables therefore change at
once when the delivery's line is added, and readers never find standings that don't fit the results. What a
stopped run leaves is not seen; the next run of the same delivery takes up the parts that are in the journal
and writes the others. One run at a time may load a store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.plans import ingest, presentation
from paddock.sources import files, versions

JOURNAL = "delivery string, name string, part string"
PUBLISHED = "step long, delivery string, seasons array<int>"
REFERENCE = ("circuits", "constructors", "drivers")
BY_SEASON = ("races", "results", "pit_stops", "lap_times", "qualifying")


def _schema(spark: SparkSession, name: str) -> T.StructType:
    if name in ingest.SPECS:
        return presentation.processed_schema(spark, name)
    empty = [spark.createDataFrame([], presentation.processed_schema(spark, n))
             for n in ("results", "races", "circuits", "drivers", "constructors")]
    table = presentation.race_results(*empty)
    if name == "race_results":
        return table.schema
    return {"driver_standings": presentation.driver_standings,
            "constructor_standings": presentation.constructor_standings}[name](table).schema


def _parts(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    return {(delivery, name): part for delivery, name, part in versions.lines(spark, f"{root}/journal", JOURNAL)}


def _read_parts(spark: SparkSession, root: str, name: str, parts: list[str]) -> DataFrame:
    """Rows of the given parts with their season and part; other parts aren't even listed."""
    fields = _schema(spark, name).fields
    fields = [f for f in fields if f.name != "race_year"] + [T.StructField("part", T.StringType())]
    if name not in REFERENCE:
        fields.append(T.StructField("race_year", T.IntegerType()))
    paths = [f"{root}/{name}/part={part}" for part in parts]
    return spark.read.schema(T.StructType(fields)).option("basePath", f"{root}/{name}").parquet(*paths)


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    parts, published = _parts(spark, root), versions.lines(spark, f"{root}/published", PUBLISHED)
    if not published:
        raise ValueError(f"{root} has no published delivery")
    if name in REFERENCE:
        return _read_parts(spark, root, name, [parts[d, name] for _, d, _ in published if (d, name) in parts][-1:])
    latest = {season: parts[delivery, name] for _, delivery, seasons in published for season in seasons}
    seasons, year = defaultdict(list), F.col("race_year")
    for season, part in latest.items():
        seasons[part].append(season)
    # A condition on folder names alone, so Spark opens the files of current seasons only.
    current = [
        (F.col("part") == part) & (year.isin([y for y in years if y is not None]) | (year.isNull() & F.lit(None in years)))
        for part, years in seasons.items()
    ]
    return _read_parts(spark, root, name, list(seasons)).where(reduce(lambda a, b: a | b, current))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the eleven tables (raw names for the processed ones) as the published deliveries leave it."""
    return _current(spark, root, name).select(*_schema(spark, name).names)


def load_delivery(spark: SparkSession, root: str, delivery: str, tables: dict[str, DataFrame], label: str = "",
                  load_time: dt.datetime | None = None, whole: bool = False) -> None:
    """Carry the raw tables of a delivery through all eleven tables; a delivery already published changes nothing.

    It brings whole seasons: every race of them, and every result, qualifying, pit stop and lap of these races.
    They replace what is stored of those seasons, so what the delivery lacks goes; rows of other races are passed
    over. A race that moves to another season needs both in the delivery. Stored rows whose race was unknown wait
    without a season, and are replaced when their race comes. Circuits, drivers and constructors may come along,
    each as a whole table; seasons that aren't delivered keep the names they were built with.

    With `whole`, the delivery is all there is: it needs all eight tables and replaces every season. A store's
    first delivery has to be whole."""
    published = versions.lines(spark, f"{root}/published", PUBLISHED)
    if delivery in [line[1] for line in published]:
        return
    if not whole and not published:
        raise ValueError("the first delivery of a store has to be whole")
    if missing := {*BY_SEASON, *(REFERENCE if whole else ())} - set(tables):
        raise ValueError(f"delivery {delivery} lacks {', '.join(sorted(missing))}")
    parts = _parts(spark, root)
    season_of = tables["races"].groupBy("race_id").agg(F.min("year").alias("race_year"))

    def keep(name: str, build) -> None:
        if (delivery, name) in parts:
            return
        part = uuid.uuid4().hex
        if name in REFERENCE:
            files.write_table(build(name), f"{root}/{name}/part={part}")
        else:
            files.write_partitioned(build(name), f"{root}/{name}/part={part}", "race_year")
        files.append_table(spark.createDataFrame([(delivery, name, part)], JOURNAL).coalesce(1), f"{root}/journal")
        parts[delivery, name] = part

    def shaped(name: str) -> DataFrame:
        return ingest.shape(name, tables[name], label, load_time)

    def by_season(name: str) -> DataFrame:
        rows = shaped(name)
        if name != "races":
            rows = rows.join(season_of, "race_id", "left" if whole else "inner")
        if whole:
            return rows
        waiting = _current(spark, root, name).where(F.col("race_year").isNull()).drop("part")
        return rows.unionByName(waiting.join(season_of, "race_id", "left_anti"))

    def written(name: str) -> DataFrame:
        return _read_parts(spark, root, name, [parts[delivery, name]]) if (delivery, name) in parts else _current(spark, root, name)

    for name in REFERENCE:
        if name in tables:
            keep(name, shaped)
    for name in BY_SEASON:
        keep(name, by_season)
    keep("race_results", lambda _: presentation.race_results(
        written("results"), written("races"), *(written(n) for n in ("circuits", "drivers", "constructors")), created=load_time))
    keep("driver_standings", lambda _: presentation.driver_standings(written("race_results")))
    keep("constructor_standings", lambda _: presentation.constructor_standings(written("race_results")))

    seasons = {None, *(year for (year,) in tables["races"].select("year").distinct().collect())}
    if whole:
        seasons.update(season for line in published for season in line[2])
    line = (len(published) + 1, delivery, sorted(seasons, key=lambda y: (y is not None, y)))
    files.append_table(spark.createDataFrame([line], PUBLISHED).coalesce(1), f"{root}/published")
