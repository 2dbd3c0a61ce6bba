"""Tables published as whole versions.

Each publication writes all rows to a folder of its own below ``versions`` and only then adds a line to
``history``, one small file that names the version now current. Readers take the latest line, so they find
either the earlier version or the new one, complete; a publication that stops halfway is never seen. An
earlier version is made current again by another line. Versions are kept until the table's owner deletes
their folders. One writer at a time may publish a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paddock.sources import files

HISTORY = "step long, version int, folder string"


def lines(spark: SparkSession, path: str, schema: str) -> list[tuple]:
    """All rows of a small table that grows by one line at a time, in order; none if nothing was written yet."""
    try:
        return sorted(tuple(row) for row in files.read_parquet(spark, path, schema).collect())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def history(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """All lines (step, version, folder) in order: one small row for each publication or restoration."""
    return lines(spark, f"{path}/history", HISTORY)


def _make_current(spark: SparkSession, path: str, step: int, version: int, folder: str) -> None:
    files.append_table(spark.createDataFrame([(step, version, folder)], HISTORY).coalesce(1), f"{path}/history")


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write all rows of `df` as the table's next version, make it current and return its number, from 1 on."""
    spark, folder = df.sparkSession, f"versions/{uuid.uuid4().hex}"
    if partition_by:
        files.write_partitioned(df, f"{path}/{folder}", partition_by)
    else:
        files.write_table(df, f"{path}/{folder}")
    past = history(spark, path)
    version = max((line[1] for line in past), default=0) + 1
    _make_current(spark, path, len(past) + 1, version, folder)
    return version


def restore(spark: SparkSession, path: str, version: int) -> None:
    """Make an earlier version current again; nothing changes if it already is."""
    past = history(spark, path)
    folders = {line[1]: line[2] for line in past}
    if version not in folders:
        raise ValueError(f"{path} has no version {version}")
    if past[-1][1] != version:
        _make_current(spark, path, len(past) + 1, version, folders[version])


def read_version(spark: SparkSession, path: str, version: int | None = None, schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of one version; without a number, of the current one."""
    found = [folder for _, number, folder in history(spark, path) if version in (None, number)]
    if not found:
        raise ValueError(f"{path} has no version {version or 'yet'}")
    return files.read_parquet(spark, f"{path}/{found[-1]}", schema)
