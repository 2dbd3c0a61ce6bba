"""Deliveries in the source's own spelling, and texts at the edge of what parses."""

import re

import pytest
from pyspark.sql import functions as F

from paddock.functions import columns
from paddock.plans import incremental
from paddock.sources import files, schemas

# A few invented rows, spelled in snake case.
ROWS = {
    "constructors": '{"constructor_id":1,"constructor_ref":"apex","name":"Apex","nationality":"A","url":"u"}',
    "drivers": '{"driver_id":1,"driver_ref":"stone","code":"STO","name":{"forename":"Ada","surname":"Stone"},"dob":"1990-01-31"}',
    "results": '{"result_id":1,"race_id":2,"driver_id":3,"constructor_id":4,"position_text":"1","position_order":1,'
    '"fastest_lap":2,"fastest_lap_time":"1:28.100","fastest_lap_speed":"210.5","status_id":1,"points":12.5}',
    "qualifying": '{"qualify_id":1,"race_id":2,"driver_id":3,"constructor_id":4,"q1":"1:20.000"}',
}


@pytest.mark.parametrize("table", ROWS)
def test_json_in_camel_case_reads_like_snake_case(spark, tmp_path, table):
    camel = re.sub(r'_(\w)(?=\w*":)', lambda m: m[1].upper(), ROWS[table])
    assert camel != ROWS[table]
    found = []
    for name, row in (("snake", ROWS[table]), ("camel", camel)):
        (tmp_path / name).write_text(row)
        found.append(files.read_json_lines(spark, str(tmp_path / name), schemas.RAW[table]).first())
    assert found[0] == found[1] and found[0][0] == 1


def test_times_must_have_the_exact_form(spark):
    texts = ["1:31.250", "1:31.250\n", "99999999999999999:31.250", "22.125", "22.125\n", "99999999999999999999.125"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(columns.lap_time_ms(F.col("t")), columns.duration_ms(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(91250, 91250), (None, None), (None, None), (None, 22125), (None, None), (None, None)]


def test_unicode_blanks_are_white_space(spark):
    assert spark.range(1).select(columns.tidy_text(F.lit(" Ada  Lee "))).first()[0] == "Ada Lee"


def test_upsert_moves_a_row_to_another_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "id long, points long, race long"
    spark.createDataFrame([(1, 5, 10), (2, 6, 10), (3, 7, 20)], schema).write.partitionBy("race").parquet(path)
    batch = spark.createDataFrame([(2, 9, 20)], schema)
    for _ in range(2):
        found = incremental.merge_by_key(spark, path, batch, "id", "race")
        assert sorted(map(tuple, found.collect())) == [(1, 5, 10), (2, 9, 20), (3, 7, 20)]
