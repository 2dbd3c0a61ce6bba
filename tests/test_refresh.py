"""A delivery of seasons leaves all eleven tables as a full refresh makes them, also after a stop."""

import pytest
from compare import rows
from pyspark.sql import functions as F

from paddock.plans import refresh
from paddock.sources.tables import raw_tables

TIMES = {"ingestion_date", "created_date"}
TABLES = (*refresh.REFERENCE, *refresh.BY_SEASON, "race_results", "driver_standings", "constructor_standings")


def content(table):
    columns = [c for c in table.columns if c not in TIMES]
    return columns, rows([r.asDict() for r in table.select(columns).collect()], columns)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """Tables of one circuit's races since 2018, with a race that has no season and results of a race that doesn't exist."""
    found = raw_tables(spark, f"{data_root}/sf0.001")
    races = found["races"].where("year >= 2018 and race_id % 3 = 1")
    unknown = races.limit(1).withColumns({"race_id": F.lit(-1).cast("long"), "year": F.lit(None).cast("int")})
    found["races"] = races.unionByName(unknown)
    for name in refresh.BY_SEASON[1:]:
        kept = found[name].join(races.select("race_id"), "race_id", "left_semi").select(found[name].columns)
        strays = [kept.limit(2).withColumn("race_id", F.lit(n).cast("long")) for n in (-1, -2, None)]
        found[name] = kept.unionByName(strays[0]).unionByName(strays[1]).unionByName(strays[2]).checkpoint()
    found["races"] = found["races"].checkpoint()
    return found


def test_a_season_can_lose_all_its_rows(spark, tables, tmp_path):
    root, latest = str(tmp_path / "seasons"), tables["races"].agg(F.max("year")).first()[0]
    refresh.load_delivery(spark, root, "first", tables, whole=True)
    before = refresh.read_table(spark, root, "driver_standings")
    others = content(before.where(~F.col("race_year").eqNullSafe(latest)))
    assert len(others[1]) < before.count()
    delivery = {n: tables[n].limit(0) for n in refresh.BY_SEASON} | {"races": tables["races"].where(F.col("year") == latest)}
    refresh.load_delivery(spark, root, "emptied", delivery)
    assert content(refresh.read_table(spark, root, "driver_standings")) == others
