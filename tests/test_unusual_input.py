"""Jobs on rows that real deliveries hold now and then: no finishers, undated races, a handful of rows."""

import pytest

from paddock import jobs
from paddock.plans import  ratings
from paddock.sources import files, schemas


def result(result_id, race_id, driver_id, position):
    fields = dict.fromkeys(schemas.RESULTS.fieldNames()) | {"result_id": result_id, "race_id": race_id, "driver_id": driver_id}
    return tuple((fields | {"constructor_id": 1, "grid": 1, "position": position}).values())


def test_no_scores_without_finishers(spark):
    assert ratings.driver_beat_rank(spark.createDataFrame([result(1, 1, 9, None)], schemas.RESULTS)).collect() == []


@pytest.fixture
def folders_read(spark, tmp_path, monkeypatch):
    """A snapshot with results of three races, and the list of paths from which stored tables are read."""
    rows = [result(i, i % 3, 9, 1) for i in range(9)]
    spark.createDataFrame(rows, schemas.RESULTS).write.parquet(f"{tmp_path}/results.parquet")
    read, paths = files.read_parquet, []
    monkeypatch.setattr(files, "read_parquet", lambda spark, path, *schema: paths.append(path) or read(spark, path, *schema))
    return str(tmp_path), paths


def test_a_preview_lists_the_stored_races_once(spark, folders_read):
    assert jobs.preview_results(spark, folders_read[0]).count() == 5
    assert [path.rsplit("/", 1)[1] for path in folders_read[1]] == ["results"]


def test_reading_one_race_lists_no_other(spark, folders_read):
    assert jobs.read_results_partition(spark, folders_read[0], race_id=2).count() == 3
    assert [path.rsplit("/", 1)[1] for path in folders_read[1]] == ["race_id=2"]
