"""Streaming jobs: arrivals in several files, restarts on the same checkpoint,
late and repeated rows. Rows are built by the tests."""

import tempfile

from pyspark.sql import functions as F

from paddock.plans import ingest
from paddock.sources import schemas, versions
from paddock.streaming import jobs as streams

from compare import rows


def _arrive(spark, folder, data, schema):
    spark.createDataFrame(data, schema).write.mode("append").parquet(folder)


def _drain(query):
    query.awaitTermination()


def test_ingest_resumes_without_loss_or_duplication(spark):
    root = tempfile.mkdtemp(prefix="stream-ingest-")
    src, sink, cp = f"{root}/src", f"{root}/sink", f"{root}/cp"
    first = [(1, 1, 1, 1, "1:31.250", 91250), (1, 1, 1, 1, "1:31.250", 91250)]
    second = [(1, 1, 2, 1, "1:30.000", None), (7, 9, 1, None, "2:00.000", 120000)]
    _arrive(spark, src, first, schemas.LAP_TIMES)
    _drain(streams.ingest_lap_times(spark, src, sink, cp, label="feed", fmt="parquet"))
    _drain(streams.ingest_lap_times(spark, src, sink, cp, label="feed", fmt="parquet"))
    _arrive(spark, src, second, schemas.LAP_TIMES)
    _drain(streams.ingest_lap_times(spark, src, sink, cp, label="feed", fmt="parquet", max_files_per_trigger=1))
    got = spark.read.parquet(sink)
    cols = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "datasource"]
    expected = [dict(zip(cols, r + ("feed",))) for r in first + second]
    assert rows([r.asDict() for r in got.select(*cols).collect()], cols) == rows(expected, cols)
    assert got.where(F.col("ingestion_date").isNull()).count() == 0


def test_live_positions_ignore_late_and_repeated_laps(spark):
    root = tempfile.mkdtemp(prefix="stream-live-")
    src, out, cp = f"{root}/src", f"{root}/out", f"{root}/cp"
    _arrive(spark, src, [(1, 1, 1, 3, "1:40.000", 100000), (1, 1, 2, 2, "1:35.000", 95000),
                         (1, 1, 3, 1, "1:30.000", None)], schemas.LAP_TIMES)
    _drain(streams.live_positions(spark, src, out, cp))
    _arrive(spark, src, [(1, 1, 2, 2, "1:35.000", 95000), (1, 2, 1, 1, "1:39.000", 99000)], schemas.LAP_TIMES)
    _drain(streams.live_positions(spark, src, out, cp))
    got = {(r["race_id"], r["driver_id"]): tuple(r)[2:] for r in versions.read_version(spark, out).collect()}
    assert got == {(1, 1): (3, 1, 2, 195000), (1, 2): (1, 1, 1, 99000)}


def test_live_positions_keep_one_state_row_for_each_driver(spark):
    root = tempfile.mkdtemp(prefix="stream-live-")
    laps = [(1, driver, lap, 1, "1:40.000", None if driver == 3 else 100000) for driver in (1, 2, 3) for lap in range(1, 11)]
    _arrive(spark, f"{root}/src", laps + laps[:5], schemas.LAP_TIMES)
    query = streams.live_positions(spark, f"{root}/src", f"{root}/out", f"{root}/cp")
    _drain(query)
    assert [s["numRowsTotal"] for s in query.lastProgress["stateOperators"]] == [3]
    got = sorted(tuple(r)[1:] for r in versions.read_version(spark, f"{root}/out").collect())
    assert got == [(1, 10, 1, 10, 1000000), (2, 10, 1, 10, 1000000), (3, 10, 1, 0, None)]


def test_dedupe_passes_each_result_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-dedupe-")
    src, sink, cp = f"{root}/src", f"{root}/sink", f"{root}/cp"
    row = (5, 2, 1, 1, 7, 1, 1, "1", 1, 25.0, 50, "1:30:00.000", 5400000, 40, 1, "1:28.000", "200.1", 1)
    _arrive(spark, src, [row, row], schemas.RESULTS)
    _drain(streams.dedupe_results(spark, src, sink, cp))
    _arrive(spark, src, [row, (6,) + row[1:]], schemas.RESULTS)
    _drain(streams.dedupe_results(spark, src, sink, cp))
    assert sorted(r["result_id"] for r in spark.read.parquet(sink).collect()) == [5, 6]
