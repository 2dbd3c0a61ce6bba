"""Tables published as versions: readers find one complete version at any time."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from paddock.operators.frames import exact_median, with_rank
from paddock.sources import versions


def test_publish_stop_and_restore(spark, tmp_path):
    path, table = str(tmp_path / "t"), spark.range(6).withColumn("year", F.col("id") % 2)
    with pytest.raises(ValueError, match="no version"):
        versions.read_version(spark, path)
    assert versions.publish(table.where("id < 3"), path, "year") == 1
    earlier = versions.read_version(spark, path)
    assert versions.publish(table, path) == 2
    with pytest.raises(PySparkException):
        versions.publish(table.withColumn("id", F.when(F.col("id") == 5, F.raise_error(F.lit("made to stop"))).otherwise(F.col("id"))), path)
    assert versions.read_version(spark, path).count() == 6
    assert earlier.count() == 3  # a reader of the version before isn't disturbed
    for _ in range(2):
        versions.restore(spark, path, 1)
        assert versions.read_version(spark, path).count() == 3
    assert len(versions.history(spark, path)) == 3
    assert versions.read_version(spark, path, 2).count() == 6
    assert versions.publish(table.limit(0), path) == 3 and versions.read_version(spark, path).count() == 0
    with pytest.raises(ValueError, match="no version 9"):
        versions.restore(spark, path, 9)


def test_ranks_share_ties_and_put_missing_values_last(spark):
    rows = [(1, 5.0, 1), (1, 5.0, 1), (1, 5.0, 0), (1, None, 9), (1, 2.0, None), (2, 1.0, 1), (None, 3.0, 1)]
    ranked = with_rank(spark.createDataFrame(rows, "year int, points double, wins int"), ["year"], ["points", "wins"])
    assert sorted((r.year or 0, r["rank"], r.points) for r in ranked.collect() if r.points) == [
        (0, 1, 3.0), (1, 1, 5.0), (1, 1, 5.0), (1, 3, 5.0), (1, 4, 2.0), (2, 1, 1.0),
    ]
    assert ranked.where("points is null").first()["rank"] == 5


@pytest.mark.parametrize("values", [[7], [1, 2], [5, 5, 5, 9000], [1, 999, 1000, 1001, 5000], [None, 3, -4000, 10, 10, 2500]])
def test_exact_median(spark, values):
    table = spark.createDataFrame([("a", x) for x in values], "k string, x int")
    expected = table.agg(F.median("x")).first()[0]
    assert exact_median(table, ["k"], "x", "m").collect() == [("a", expected)]
