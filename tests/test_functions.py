"""Column functions on odd text: partial, padded, overlong and marker values."""

from pyspark.sql import functions as F

from paddock.functions.columns import duration_ms, full_name, lap_time_ms, tidy_text


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_lap_time_text(spark):
    values = ["1:31.250", "101:02.003", "0:59.999", "1:60.000", "1:5.000", " 1:31.250", "1:31.25",
              "", "\\N", None, "91.250", "99999999999999999999:00.000"]
    assert _one_col(spark, values, lap_time_ms) == [
        91250, 6062003, 59999, None, None, None, None, None, None, None, None, None
    ]


def test_pit_duration_text(spark):
    values = ["22.125", "1:02.500", "125.000", "22.12", " 22.125", "1:2.500", "", None, "\\N"]
    assert _one_col(spark, values, duration_ms) == [22125, 62500, 125000, None, None, None, None, None, None]


def test_tidy_text(spark):
    assert _one_col(spark, ["  Ada   Lee ", "\tBo\n", "   ", "", None], tidy_text) == ["Ada Lee", "Bo", None, None, None]


def test_full_name_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ada", "Stone"), ("Fay", None), (None, "Reed"), (" Cy", "Valé ")], "f string, s string")
    assert [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()] == [
        "Ada Stone", None, None, " Cy Valé "
    ]
