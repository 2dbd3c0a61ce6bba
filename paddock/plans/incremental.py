"""Incremental maintenance of stored tables: key merges, race-wise appends and
partition-wise replacement. Each operation is idempotent: running it again with
the same input leaves the table unchanged, so a stopped run is simply rerun."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.sources import files


def merge_by_key(spark: SparkSession, path: str, batch: DataFrame, key: str = "result_id",
                 partition_by: str = "race_id") -> DataFrame:
    """Upsert `batch` into the table at `path` (partitioned by `partition_by`):
    stored rows whose key is in the batch are replaced by the batch row, new
    keys are inserted once however often they repeat, and other rows stay.

    Only partitions touched by the batch are rewritten (dynamic partition
    overwrite). Their new content is checkpointed first, so the overwrite never
    reads the files it replaces. A key may move to another partition; the one it
    leaves is rewritten too, and stays without rows if that was its last."""
    stored = files.read_parquet(spark, path, batch.schema).select(*batch.columns)
    incoming = batch.dropDuplicates([key])
    moved_from = stored.join(incoming.select(key), key, "left_semi").select(partition_by)
    touched = incoming.select(partition_by).union(moved_from).distinct().checkpoint(eager=True)
    kept = stored.join(touched, partition_by, "left_semi").join(incoming.select(key), key, "left_anti")
    rewritten = kept.unionByName(incoming).checkpoint(eager=True)
    emptied = touched.join(rewritten.select(partition_by).distinct(), partition_by, "left_anti")
    files.overwrite_partitions(rewritten, path, partition_by)
    # An overwrite by partition can't empty one, so each of these few gets a file without rows.
    for (value,) in emptied.toLocalIterator():
        files.write_table(rewritten.drop(partition_by).limit(0), f"{path}/{partition_by}={value}")
    return files.read_parquet(spark, path, batch.schema).select(*batch.columns)


def append_load(spark: SparkSession, path: str, load: DataFrame) -> None:
    """Add rows to the table of loads at `path`, all of them or none.

    The rows go to a folder of their own below ``rows``. Only then is the load's
    name added to ``finished``, as one small file; `read_loads` passes over loads
    without it, so what a stopped run left behind is never seen."""
    name = uuid.uuid4().hex
    files.write_table(load, f"{path}/rows/load={name}")
    files.append_table(spark.createDataFrame([(name,)], "load string").coalesce(1), f"{path}/finished")


def read_loads(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished loads at `path`."""
    rows = files.read_parquet(spark, f"{path}/rows", T.StructType([*schema.fields, T.StructField("load", T.StringType())]))
    finished = files.read_parquet(spark, f"{path}/finished", "load string")
    return rows.join(finished, "load", "left_semi").select(*schema.names)


def append_new_races(spark: SparkSession, path: str, incoming: DataFrame, key: str = "race_id") -> DataFrame:
    """Append the rows of every `key` value not yet present in the table of loads
    at `path` (see `append_load`), all rows of a value together, repeats included;
    values already stored are skipped whole. A rerun after a stop adds what the
    stopped run did not finish; a rerun after success appends nothing. One run at
    a time may load a table."""
    present = read_loads(spark, path, incoming.schema).select(key).distinct()
    append_load(spark, path, incoming.join(present, key, "left_anti").select(*incoming.columns))
    return read_loads(spark, path, incoming.schema)


def replace_partitions(spark: SparkSession, path: str, load: DataFrame, partition_by: str) -> DataFrame:
    """Replace only the partitions of `partition_by` present in `load`."""
    files.overwrite_partitions(load, path, partition_by)
    return files.read_parquet(spark, path, load.schema).select(*load.columns)
