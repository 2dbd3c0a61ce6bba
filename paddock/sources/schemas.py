"""Declared schemas of the raw inputs and of the tables the jobs write.

Raw files are always read with these schemas, never inferred: inference costs a
full pass over the data and guesses types that differ from file to file. Spark's
file readers do not enforce non-nullable fields, so every field is nullable and
no row is rejected on read.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NAME = T.StructType(
    [T.StructField("forename", T.StringType()), T.StructField("surname", T.StringType())]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CIRCUITS = _struct(
    ("circuit_id", T.LongType()),
    ("circuit_ref", T.StringType()),
    ("name", T.StringType()),
    ("location", T.StringType()),
    ("country", T.StringType()),
    ("lat", T.DoubleType()),
    ("lng", T.DoubleType()),
    ("alt", T.IntegerType()),
    ("url", T.StringType()),
)

RACES = _struct(
    ("race_id", T.LongType()),
    ("year", T.IntegerType()),
    ("round", T.IntegerType()),
    ("circuit_id", T.LongType()),
    ("name", T.StringType()),
    ("date", T.StringType()),
    ("time", T.StringType()),
    ("url", T.StringType()),
)

# Constructors are declared with a DDL string, as the source documents them.
CONSTRUCTORS_DDL = (
    "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, url STRING"
)

DRIVERS = _struct(
    ("driver_id", T.LongType()),
    ("driver_ref", T.StringType()),
    ("number", T.IntegerType()),
    ("code", T.StringType()),
    ("name", _NAME),
    ("dob", T.DateType()),
    ("nationality", T.StringType()),
    ("url", T.StringType()),
)

RESULTS = _struct(
    ("result_id", T.LongType()),
    ("race_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("constructor_id", T.LongType()),
    ("number", T.IntegerType()),
    ("grid", T.IntegerType()),
    ("position", T.IntegerType()),
    ("position_text", T.StringType()),
    ("position_order", T.IntegerType()),
    ("points", T.DoubleType()),
    ("laps", T.IntegerType()),
    ("time", T.StringType()),
    ("milliseconds", T.IntegerType()),
    ("fastest_lap", T.IntegerType()),
    ("rank", T.IntegerType()),
    ("fastest_lap_time", T.StringType()),
    ("fastest_lap_speed", T.StringType()),
    ("status_id", T.IntegerType()),
)

PIT_STOPS = _struct(
    ("race_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("stop", T.IntegerType()),
    ("lap", T.IntegerType()),
    ("time", T.StringType()),
    ("duration", T.StringType()),
    ("milliseconds", T.IntegerType()),
)

LAP_TIMES = _struct(
    ("race_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("lap", T.IntegerType()),
    ("position", T.IntegerType()),
    ("time", T.StringType()),
    ("milliseconds", T.IntegerType()),
)

QUALIFYING = _struct(
    ("qualify_id", T.LongType()),
    ("race_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("constructor_id", T.LongType()),
    ("number", T.IntegerType()),
    ("position", T.IntegerType()),
    ("q1", T.StringType()),
    ("q2", T.StringType()),
    ("q3", T.StringType()),
)

TYRES = _struct(
    ("race_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("stop", T.IntegerType()),
    ("compound", T.StringType()),
)

SPRINT_LAPS = _struct(
    ("race_id", T.LongType()),
    ("driver_id", T.LongType()),
    ("lap", T.IntegerType()),
    ("time", T.StringType()),
    ("milliseconds", T.IntegerType()),
)

# Tables that analyses read as they are; they have no delivery format of their own.
TRACKSIDE: dict[str, T.StructType] = {"tyres": TYRES, "sprint_laps": SPRINT_LAPS}

# Declared schema per raw table: a StructType, or a DDL string where the source
# documents one. Both are accepted by every Spark reader.
RAW: dict[str, T.StructType | str] = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS_DDL,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}
