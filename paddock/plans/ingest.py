"""Raw-to-processed ingestion of the eight source tables.

Each table follows one pattern: read the raw delivery with a declared schema,
shape it with a single `select` (renames to snake case, derived columns, a
source label and a load time), and replace the processed table. A misspelt
column therefore fails analysis instead of silently surviving a rename.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_timestamp
from paddock.operators.frames import with_audit
from paddock.sources import delivery, files, schemas


@dataclass(frozen=True)
class TableSpec:
    """How one raw table becomes a processed table."""

    raw: str  # raw table name
    processed: str  # processed table (folder) name
    read: Callable[[SparkSession, str], DataFrame]  # reads the raw delivery at a path
    columns: Callable[[], list[Column]]  # output columns before the audit pair
    partition_by: str | None = None
    many_folders: bool = False  # its partitions are many and hold a few rows each


def _csv(schema, header=True):
    return lambda spark, path: files.read_csv(spark, path, schema, header=header)


def _json_lines(schema):
    return lambda spark, path: files.read_json_lines(spark, path, schema)


def _json_documents(schema):
    return lambda spark, path: files.read_json_documents(spark, path, schema)


def _cols(*names: str) -> Callable[[], list[Column]]:
    return lambda: [F.col(n) for n in names]


SPECS: dict[str, TableSpec] = {
    "circuits": TableSpec(
        "circuits",
        "circuits",
        _csv(schemas.CIRCUITS),
        lambda: [
            F.col("circuit_id"),
            F.col("circuit_ref"),
            F.col("name"),
            F.col("location"),
            F.col("country"),
            F.col("lat").alias("latitude"),
            F.col("lng").alias("longitude"),
            F.col("alt").alias("altitude"),
        ],
    ),
    "races": TableSpec(
        "races",
        "race",  # the processed race table keeps its singular name
        _csv(schemas.RACES),
        lambda: [
            F.col("race_id"),
            F.col("year").alias("race_year"),
            F.col("round"),
            F.col("circuit_id"),
            F.col("name"),
            race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"),
        ],
        partition_by="race_year",
    ),
    "constructors": TableSpec(
        "constructors",
        "constructors",
        _json_lines(schemas.CONSTRUCTORS_DDL),
        _cols("constructor_id", "constructor_ref", "name", "nationality"),
    ),
    "drivers": TableSpec(
        "drivers",
        "drivers",
        _json_lines(schemas.DRIVERS),
        lambda: [
            F.col("driver_id"),
            F.col("driver_ref"),
            F.col("number"),
            F.col("code"),
            full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
            F.col("dob"),
            F.col("nationality"),
        ],
    ),
    "results": TableSpec(
        "results",
        "results",
        _json_lines(schemas.RESULTS),
        _cols(*[f.name for f in schemas.RESULTS.fields if f.name != "status_id"]),
        partition_by="race_id",
        many_folders=True,
    ),
    "pit_stops": TableSpec(
        "pit_stops",
        "pit_stops",
        _json_documents(schemas.PIT_STOPS),
        _cols(*schemas.PIT_STOPS.fieldNames()),
    ),
    "lap_times": TableSpec(
        "lap_times",
        "lap_times",
        _csv(schemas.LAP_TIMES, header=False),
        _cols(*schemas.LAP_TIMES.fieldNames()),
    ),
    "qualifying": TableSpec(
        "qualifying",
        "qualifying",
        _json_documents(schemas.QUALIFYING),
        _cols(*schemas.QUALIFYING.fieldNames()),
    ),
}

RAW_ORDER = tuple(SPECS)


def shape(name: str, raw: DataFrame, label: str = "", load_time: dt.datetime | None = None) -> DataFrame:
    """The processed form of a raw table: one projection plus the audit columns."""
    return with_audit(raw.select(*SPECS[name].columns()), label, load_time)


def read_delivery(spark: SparkSession, name: str, raw_root: str) -> DataFrame:
    """Read a raw table from its delivered files below `raw_root`."""
    return SPECS[name].read(spark, delivery.raw_path(raw_root, name))


def processed_path(processed_root: str, name: str) -> str:
    return f"{processed_root.rstrip('/')}/{SPECS[name].processed}"


def write(name: str, shaped: DataFrame, processed_root: str, partition_by: str | None | bool = True) -> str:
    """Replace the processed table and return its path, without listing the files
    written. `partition_by=True` uses the table's own layout, None or False writes
    it unpartitioned, a column name overrides the layout."""
    path = processed_path(processed_root, name)
    column = SPECS[name].partition_by if partition_by is True else (partition_by or None)
    if column:
        files.write_partitioned(shaped, path, column, SPECS[name].many_folders and column == SPECS[name].partition_by)
    else:
        files.write_table(shaped, path)
    return path


def store(spark: SparkSession, name: str, shaped: DataFrame, processed_root: str,
          partition_by: str | None | bool = True) -> DataFrame:
    """Replace the processed table (see `write`) and return it as read back from
    storage, with the columns in their declared order (a partition column would
    otherwise move to the end)."""
    path = write(name, shaped, processed_root, partition_by)
    return files.read_parquet(spark, path, shaped.schema).select(*shaped.columns)


def ingest_table(spark: SparkSession, name: str, raw_root: str, processed_root: str,
                 label: str = "", load_time: dt.datetime | None = None,
                 partition_by: str | None | bool = True) -> DataFrame:
    """Load one raw delivery into its processed table (the per-table jobs)."""
    shaped = shape(name, read_delivery(spark, name, raw_root), label, load_time)
    return store(spark, name, shaped, processed_root, partition_by)


def ingest_circuits(spark, raw_root, processed_root, label="", load_time=None):
    """Circuits: snake-case ids, full-word coordinates; url dropped."""
    return ingest_table(spark, "circuits", raw_root, processed_root, label, load_time)


def ingest_races(spark, raw_root, processed_root, label="", load_time=None):
    """Races: date and start time merged into race_timestamp; partitioned by season."""
    return ingest_table(spark, "races", raw_root, processed_root, label, load_time)


def ingest_constructors(spark, raw_root, processed_root, label="", load_time=None):
    """Constructors: url dropped; repeated rows and shared names kept as delivered."""
    return ingest_table(spark, "constructors", raw_root, processed_root, label, load_time)


def ingest_drivers(spark, raw_root, processed_root, label="", load_time=None):
    """Drivers: nested name flattened to 'forename surname'; url dropped."""
    return ingest_table(spark, "drivers", raw_root, processed_root, label, load_time)


def ingest_results(spark, raw_root, processed_root, label="", load_time=None, partition_by=True):
    """Results: status dropped; partitioned by race unless the caller overrides it."""
    return ingest_table(spark, "results", raw_root, processed_root, label, load_time, partition_by)


def ingest_pit_stops(spark, raw_root, processed_root, label="", load_time=None):
    """Pit stops from the multi-line JSON document; durations stay text."""
    return ingest_table(spark, "pit_stops", raw_root, processed_root, label, load_time)


def ingest_lap_times(spark, raw_root, processed_root, label="", load_time=None):
    """Lap times from every headerless split file matching the name pattern."""
    return ingest_table(spark, "lap_times", raw_root, processed_root, label, load_time)


def ingest_qualifying(spark, raw_root, processed_root, label="", load_time=None):
    """Qualifying from a folder of multi-line JSON files."""
    return ingest_table(spark, "qualifying", raw_root, processed_root, label, load_time)


def row_counts(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, rows_written) row per written table, counted from storage.

    The counts are combined into one union so Spark runs them as one job whose
    scans only read Parquet footers and row-group metadata."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(table).alias("table_name"), "rows_written"
        )
        for table, df in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_all(spark: SparkSession, raw_root: str, processed_root: str, label: str = "",
               load_time: dt.datetime | None = None,
               sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Refresh the whole processed layer under one source label.

    Tables are replaced one after another; a stop part-way leaves the earlier
    tables replaced, and running again rewrites all eight. `sources` may supply
    already-read raw tables (for example a Parquet snapshot) instead of the
    delivered files below `raw_root`."""
    written = {}
    for name in RAW_ORDER:
        raw = sources[name] if sources is not None else read_delivery(spark, name, raw_root)
        written[SPECS[name].processed] = store(
            spark, name, shape(name, raw, label, load_time), processed_root
        )
    return row_counts(spark, written)
