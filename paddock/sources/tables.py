"""Access to a directory of raw tables stored as one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources import schemas
from paddock.session import table_path

RAW_TABLES = tuple(schemas.RAW)


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (columns in declared order)."""
    return spark.read.schema((schemas.RAW | schemas.TRACKSIDE)[name]).parquet(table_path(tables_dir, name))


def raw_tables(spark: SparkSession, tables_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: raw_table(spark, tables_dir, n) for n in names}
