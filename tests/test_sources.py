"""Readers and writers: delivered formats round trip, partition layouts,
untyped and inferred reads. Rows are built by the tests; names are invented."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans import ingest
from paddock.sources import files, schemas


def _circuits(spark):
    rows = [
        (1, "north", 'The "Quote" Ring, Long', "Norvik ", "Aland", 60.1, 19.9, 12, "u"),
        (2, "bay", "Bay Circuit", "", "Beland", -33.5, 151.2, None, "\\N"),
        (3, "vale", "Circuit Valé", None, "Çora", 0.0, -0.25, -3, "x" * 5000),
    ]
    return spark.createDataFrame(rows, schemas.CIRCUITS)


def test_partitioned_write_replaces_stale_partitions_and_reads_one(spark):
    root = tempfile.mkdtemp(prefix="parts-") + "/t"
    first = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "race_id bigint, v int")
    files.write_partitioned(first, root, "race_id")
    files.write_partitioned(first.where("race_id = 1"), root, "race_id")
    assert [n for n in os.listdir(root) if n.startswith("race_id=")] == ["race_id=1"]
    one = files.read_partition(spark, root, "race_id", 1)
    assert one.columns == ["v"] and [r["v"] for r in one.collect()] == [10]


def test_many_race_folders_are_written_by_all_cores(spark):
    root = tempfile.mkdtemp(prefix="races-")
    rows = spark.range(120).selectExpr("id as result_id", "id % 60 as race_id")
    results = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in schemas.RESULTS.fields])
    path = ingest.write("results", ingest.shape("results", results), root)
    written = {d: [n for n in os.listdir(f"{path}/{d}") if n.startswith("part-")] for d in os.listdir(path) if "=" in d}
    assert len(written) == 60 and all(len(names) == 1 for names in written.values())
    assert len({names[0].split("-")[1] for names in written.values()}) >= 8
    assert files.read_parquet(spark, path).count() == 120


def test_dynamic_overwrite_keeps_other_partitions(spark):
    root = tempfile.mkdtemp(prefix="dyn-") + "/t"
    files.write_partitioned(spark.createDataFrame([(1, 10), (2, 20)], "y int, v int"), root, "y")
    files.overwrite_partitions(spark.createDataFrame([(2, 99)], "y int, v int"), root, "y")
    assert sorted(map(tuple, files.read_parquet(spark, root).select("v", "y").collect())) == [(10, 1), (99, 2)]


def test_race_timestamp_rejects_partial_times(spark):
    from paddock.functions.columns import race_timestamp

    df = spark.createDataFrame(
        [("2020-07-05", "13:10:00"), ("2020-07-05", "13:10"), ("2020-07-05", "\\N"), ("2020-07-05", None)],
        "d string, t string",
    )
    got = [r[0] for r in df.select(race_timestamp(F.col("d"), F.col("t"))).collect()]
    assert got == [dt.datetime(2020, 7, 5, 13, 10), None, None, None]
