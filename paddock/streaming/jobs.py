"""Streaming ingestion, deduplication and live aggregates.

Sources are folders (or globs) of files that keep arriving: Parquet, or the
delivered headerless CSV split files for lap times. Sinks:

- append jobs (ingestion, deduplication) write Parquet through the file sink,
  whose commit log makes every input row land exactly once across restarts;
- aggregate jobs keep their state in the checkpoint and republish the whole
  current table after every micro-batch (complete output mode), so the
  published table always reflects every row received so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.plans import presentation
from paddock.session import checkpoint_root
from paddock.sources import schemas, versions
from paddock.sources.files import CSV_TEXT

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, name: str, source: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of arriving files with its declared schema."""
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(header="false", **CSV_TEXT).csv(source)
    return reader.format(fmt).load(source)


def table_glob(tables_dir: str, name: str) -> str:
    """Source path for streaming one `<name>.parquet` table of a tables
    directory. The file source wants a folder or a glob, not a single file, so
    the name is written as a glob that matches only itself."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large keyed state on local disk (RocksDB) instead of the JVM heap,
    unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _start(stream: DataFrame, checkpoint: str, sink: Callable, mode: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return sink(writer)


def _append_parquet(path: str) -> Callable:
    return lambda writer: writer.format("parquet").start(path)


def _republish(path: str, finish: Callable[[DataFrame], DataFrame]) -> Callable:
    """Publish the whole current table as a new version after each micro-batch, so readers
    (`versions.read_version`) always find a complete one."""
    def publish(batch: DataFrame, epoch_id: int) -> None:
        versions.publish(finish(batch), path)

    return lambda writer: writer.foreachBatch(publish).start()


# --- the jobs -----------------------------------------------------------------

def ingest_lap_times(spark: SparkSession, source: str, sink: str, checkpoint: str, label: str = "",
                     fmt: str = "csv", max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append every arriving lap time row to the processed lap table with the
    source label and the batch's load time; repeats stay repeated."""
    stream = read_stream(spark, "lap_times", source, fmt, max_files_per_trigger).withColumns(
        {"datasource": F.lit(label), "ingestion_date": F.current_timestamp()}
    )
    return _start(stream, checkpoint, _append_parquet(sink), "append", available_now, None)


def dedupe_results(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pass each result_id on once: the first arriving copy, however late the
    others come (the seen ids are kept as state, with no watermark)."""
    _prefer_rocksdb(spark)
    stream = read_stream(spark, "results", source, fmt, max_files_per_trigger).dropDuplicates(["result_id"])
    return _start(stream, checkpoint, _append_parquet(sink), "append", available_now, None)


def live_positions(spark: SparkSession, source: str, published: str, checkpoint: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running order per race: each driver's highest lap seen, the position
    recorded on it, distinct timed laps and elapsed time. The state is one row for
    each driver in a race with the laps seen so far, so repeats and late rows never
    change a value, and it has far fewer keys than there are laps."""
    _prefer_rocksdb(spark)
    agg = read_stream(spark, "lap_times", source, fmt, max_files_per_trigger).groupBy("race_id", "driver_id").agg(
        F.collect_set(F.struct("lap", "position", "milliseconds")).alias("laps")
    )

    def finish(batch: DataFrame) -> DataFrame:
        first_copy = F.filter("laps", lambda x, i: (i == 0) | ~x.lap.eqNullSafe(F.get("laps", i - 1).lap))
        last = F.element_at("laps", -1)
        timed = F.filter("laps", lambda x: x.milliseconds.isNotNull())
        total = F.aggregate("timed", F.lit(0).cast("bigint"), lambda ms, x: ms + x.milliseconds)
        return (
            batch.withColumn("laps", F.array_sort("laps"))
            .withColumn("laps", first_copy)
            .withColumn("timed", timed)
            .select(
                "race_id", "driver_id", last.lap.alias("last_lap"), last.position.alias("position"),
                F.size("timed").cast("bigint").alias("laps_with_time"),
                F.when(F.size("timed") > 0, total).alias("elapsed_ms"),
            )
        )

    return _start(agg, checkpoint, _republish(published, finish), "complete", available_now, None)


def fastest_lap(spark: SparkSession, source: str, published: str, checkpoint: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Fastest timed lap per race (ties: smaller driver_id, then lap)."""
    laps = read_stream(spark, "lap_times", source, fmt, max_files_per_trigger)
    agg = laps.where(F.col("milliseconds").isNotNull()).groupBy("race_id").agg(
        F.min(F.struct("milliseconds", "driver_id", "lap", "time")).alias("f")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "race_id", F.col("f.driver_id").alias("driver_id"), F.col("f.lap").alias("lap"),
            F.col("f.time").alias("time"), F.col("f.milliseconds").alias("milliseconds"),
        )

    return _start(agg, checkpoint, _republish(published, finish), "complete", available_now, None)


def pit_stop_counts(spark: SparkSession, source: str, published: str, checkpoint: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Distinct stops, total and longest stop time and the lap of the latest
    stop per race and driver."""
    _prefer_rocksdb(spark)
    stops = read_stream(spark, "pit_stops", source, fmt, max_files_per_trigger).dropDuplicates(
        ["race_id", "driver_id", "stop"]
    )
    agg = stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
        F.max(F.struct("stop", "lap")).alias("last"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "race_id", "driver_id", "stops", "total_ms", "longest_ms", F.col("last.lap").alias("last_stop_lap")
        )

    return _start(agg, checkpoint, _republish(published, finish), "complete", available_now, None)


def driver_standings(spark: SparkSession, source: str, dimensions: dict[str, DataFrame], published: str,
                     checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Driver standings (all seasons) kept current while results stream in.

    Streamed results meet the processed races, circuits, drivers and
    constructors (`dimensions`, read whole) in stream-static joins; totals are
    kept as streaming state, and each micro-batch ranks the current totals and
    republishes the table."""
    from paddock.plans import ingest

    checkpoint_root(spark)
    results = ingest.shape("results", read_stream(spark, "results", source, fmt, max_files_per_trigger))
    rows = presentation.race_results(
        results, dimensions["races"], dimensions["circuits"], dimensions["drivers"], dimensions["constructors"]
    )
    keys = presentation.DRIVER_KEYS
    totals = presentation.standings_totals(rows, keys)
    return _start(
        totals, checkpoint, _republish(published, lambda b: presentation.rank_standings(b.checkpoint(), keys)),
        "complete", available_now, None,
    )
