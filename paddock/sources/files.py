"""Readers and writers for the three storage layers.

Raw data arrives as CSV and JSON text; the processed and presentation layers are
Parquet. Every reader takes a declared schema (except the two exploration reads,
which exist to look at untyped data), so no job pays for schema inference and
a malformed field becomes NULL instead of failing the load (PERMISSIVE mode).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Schema = T.StructType | str

# Reader options that keep text byte for byte: no trimming of leading or
# trailing blanks, backslash escapes for embedded quotes, and only an unquoted
# empty field read as NULL. Spark's default null marker is the empty string,
# which would also turn a quoted empty field ("") into NULL; a NUL character
# as the marker keeps "" as empty text.
CSV_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
}


def read_csv(spark: SparkSession, path: str, schema: Schema, header: bool = True) -> DataFrame:
    """CSV with a declared schema. Columns bind by position; with header=True the
    first line of each file is skipped. `path` may be a file, a folder or a glob
    such as ``lap_times/lap_times_split_*.csv``, in which case every matching file
    is read as one table."""
    return spark.read.options(**CSV_TEXT).csv(path, schema=schema, header=header)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and every column as text."""
    return spark.read.options(**CSV_TEXT).csv(path, header=True)


def _read_json(spark: SparkSession, path: str, schema: Schema, **options: bool) -> DataFrame:
    """JSON fields may be spelled as declared (constructor_id) or in camel case
    (constructorId), as the source delivers them; JSON binds by exact name."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    camel = {f.name: re.sub(r"_(\w)", lambda m: m[1].upper(), f.name) for f in schema.fields}
    other = [T.StructField(camel[f.name], f.dataType) for f in schema.fields if camel[f.name] != f.name]
    raw = spark.read.json(path, schema=T.StructType([*schema.fields, *other]), **options)
    return raw.select(*[
        F.col(name) if name == source else F.coalesce(name, source).alias(name) for name, source in camel.items()
    ])


def read_json_lines(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """JSON Lines (one object per line) bound to a declared schema by field name.
    Nested objects map onto struct fields; ISO date text onto DateType fields."""
    return _read_json(spark, path, schema)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with the schema inferred from the values (exploration only)."""
    return spark.read.json(path)


def read_json_documents(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Multi-line JSON: each file is one document, a top-level array read as rows.
    A document cannot be split, so parallelism comes from the number of files."""
    return _read_json(spark, path, schema, multiLine=True)


def read_parquet(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """A stored table; partition columns are recovered from ``column=value``
    folder names. Passing the schema keeps partition column types stable and lets
    an empty partitioned table be read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_partition(spark: SparkSession, root: str, column: str, value) -> DataFrame:
    """One partition folder read directly; the result lacks the partition column."""
    return spark.read.parquet(f"{root.rstrip('/')}/{column}={value}")


def write_table(df: DataFrame, path: str) -> None:
    """Replace a table with the rows of `df`."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str, many_folders: bool = False) -> None:
    """Replace a table partitioned by `column`; partitions absent from `df` vanish.

    The rebalance hint shuffles rows by the partition column first, so each task
    writes few folders (instead of every task writing a file into every folder),
    while adaptive execution still splits an oversized partition value.

    With `many_folders` of a few rows each, time goes with the number of files.
    Tasks sized by bytes would be fewer than the cores, or one more than they can
    run at once, so the folders are dealt out over several tasks for each core."""
    if many_folders:
        spark = df.sparkSession
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * spark.sparkContext.defaultParallelism)
        spread = df.repartition(tasks, column)
    else:
        spread = df.hint("rebalance", column)
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(column)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions of `column` present in `df`; others stay."""
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Add the rows of `df` to a table without touching its existing files."""
    writer = df.write.mode("append")
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by)
    writer.parquet(path)
