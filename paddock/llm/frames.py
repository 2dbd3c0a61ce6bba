"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import fresh_folder

#: What counts as a word: a run of characters other than ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def stored(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then neither compute it again nor depend on an executor that may be lost.
    """
    path = fresh_folder(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; none for a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def named(value: Column, use) -> Column:
    """use(value) with the value computed once per row, however often `use` refers to it."""
    return F.element_at(F.transform(F.array(value), lambda once: use(once)), 1)


def key_range(spark: SparkSession, table: DataFrame, key: str) -> Column:
    """A number for the range of `key` that a row falls in, ascending; ranges hold about as many rows each.

    There are four ranges for each shuffle partition. A missing key falls in the first.
    """
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = table.select(F.percentile_approx(key, [i / n for i in range(1, n)], 10 * n)).first()[0]
    literal = F.array(*[F.lit(x) for x in sorted(set(bounds or []))]).cast("array<long>")
    return F.when(F.col(key).isNull(), 0).otherwise(F.size(F.filter(literal, lambda b: b <= F.col(key))))
