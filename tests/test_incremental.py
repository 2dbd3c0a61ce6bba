"""Merges, race-wise appends and partition replacement are exact and idempotent."""

import tempfile

from paddock.plans import incremental
from paddock.sources import files

SCHEMA = "result_id bigint, race_id bigint, points double"


def test_merge_by_key_updates_inserts_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    files.write_partitioned(spark.createDataFrame([(1, 10, 0.0), (2, 10, 0.0), (3, 20, 0.0)], SCHEMA), path, "race_id")
    batch = spark.createDataFrame([(2, 10, 18.0), (4, 30, 25.0), (4, 30, 25.0)], SCHEMA)
    once = sorted(map(tuple, incremental.merge_by_key(spark, path, batch).collect()))
    assert once == [(1, 10, 0.0), (2, 10, 18.0), (3, 20, 0.0), (4, 30, 25.0)]
    twice = sorted(map(tuple, incremental.merge_by_key(spark, path, batch).collect()))
    assert twice == once


def test_merge_by_key_empties_a_partition_whose_last_row_moves(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    files.write_partitioned(spark.createDataFrame([(1, 10, 0.0), (2, 20, 0.0)], SCHEMA), path, "race_id")
    for _ in range(2):
        table = incremental.merge_by_key(spark, path, spark.createDataFrame([(1, 20, 5.0)], SCHEMA))
        assert sorted(map(tuple, table.collect())) == [(1, 20, 5.0), (2, 20, 0.0)]


def test_append_new_races_adds_whole_races_once(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    laps = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 1), (3, 1)], "race_id bigint, lap int")
    incremental.append_load(spark, path, laps.where("race_id = 1"))
    first = sorted(map(tuple, incremental.append_new_races(spark, path, laps).collect()))
    assert first == sorted(map(tuple, laps.collect()))
    again = sorted(map(tuple, incremental.append_new_races(spark, path, laps).collect()))
    assert again == first


def test_append_new_races_completes_a_stopped_load(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    laps = spark.createDataFrame([(1, 1), (2, 1), (2, 2)], "race_id bigint, lap int")
    incremental.append_load(spark, path, laps.where("race_id = 1"))
    # what a load leaves that stopped after one of race 2's laps
    files.write_table(laps.where("race_id = 2 and lap = 1"), f"{path}/rows/load=stopped")
    for _ in range(2):
        got = incremental.append_new_races(spark, path, laps)
        assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1), (2, 2)]


def test_replace_partitions_only_touches_loaded_seasons(spark):
    path = tempfile.mkdtemp(prefix="seasons-") + "/t"
    files.write_partitioned(spark.createDataFrame([(1, 2019, "stale"), (2, 2020, "stale")],
                                                  "race_id bigint, race_year int, name string"), path, "race_year")
    load = spark.createDataFrame([(2, 2020, "Real"), (3, 2020, "New")], "race_id bigint, race_year int, name string")
    got = sorted(map(tuple, incremental.replace_partitions(spark, path, load, "race_year").collect()))
    assert got == [(1, 2019, "stale"), (2, 2020, "Real"), (3, 2020, "New")]
