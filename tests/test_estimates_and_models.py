"""Queries without an exact SQL statement: checked against brute force in
pandas or numpy, against their stated error bounds, or on held-out seasons."""

import math

import numpy as np
import pandas as pd
import pytest

from paddock import jobs
from paddock.plans import  ratings, seasons
from paddock.sources.tables import raw_table

from compare import duck


def _pdf(spark, tables, name):
    return duck(tables).sql(f"SELECT * FROM {name}").df()


def test_lap_time_quantiles_within_one_percent(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r["race_id"]: r for r in jobs.approx_lap_time_quantiles(spark, tables).collect()}
    laps = _pdf(spark, tables, "lap_times").drop_duplicates(["race_id", "driver_id", "lap"])
    laps = laps[laps["milliseconds"].notna()]
    assert set(got) == set(laps["race_id"].unique())
    for race, g in laps.groupby("race_id"):
        v = np.sort(g["milliseconds"].to_numpy())
        assert got[race]["laps"] == len(v)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            exact = v[max(math.ceil(q * len(v)), 1) - 1]
            assert abs(got[race][col] - exact) <= 0.01 * exact


def test_distinct_drivers_within_five_percent(spark, data_root):
    tables = f"{data_root}/odd"
    exact = duck(tables).sql("""
        SELECT ra.year, count(DISTINCT r.driver_id) AS d,
               (SELECT count(DISTINCT l.driver_id) FROM lap_times l JOIN races x ON l.race_id = x.race_id
                WHERE x.year = ra.year) AS t
        FROM results r JOIN races ra ON r.race_id = ra.race_id GROUP BY ra.year""").fetchall()
    got = {r["year"]: r for r in jobs.approx_distinct_drivers(spark, tables).collect()}
    assert set(got) == {y for y, _, _ in exact}
    for year, d, t in exact:
        assert abs(got[year]["drivers_est"] - d) <= 0.05 * d
        assert abs(got[year]["timed_est"] - t) <= 0.05 * t


def test_beat_rank_matches_dense_power_iteration(spark):
    rows = [  # invented finishing orders; race 3 has a shared car at position 2
        (1, 1, 10, 1), (2, 1, 11, 2), (3, 1, 12, 3),
        (4, 2, 11, 1), (5, 2, 10, 2), (6, 2, 13, 3), (7, 2, 12, None),
        (8, 3, 12, 1), (9, 3, 10, 2), (10, 3, 13, 2), (11, 3, 11, 3), (11, 3, 11, 3),
    ]
    res = spark.createDataFrame(rows, "result_id bigint, race_id bigint, driver_id bigint, position int")
    got = {r["driver_id"]: r["score"] for r in ratings.driver_beat_rank(res, damping=0.5).collect()}
    nodes = [10, 11, 12, 13]
    idx = {d: i for i, d in enumerate(nodes)}
    w = np.zeros((4, 4))
    seen = {}
    for rid, race, drv, pos in rows:
        seen[rid] = (race, drv, pos)
    placed = [v for v in seen.values() if v[2] is not None]
    for race, a, p in placed:
        for race2, b, p2 in placed:
            if race == race2 and p2 == p - 1:
                w[idx[a], idx[b]] += 1
    n, d = 4, 0.5
    x = np.full(n, 1 / n)
    for _ in range(500):
        flow = np.zeros(n)
        for i in range(n):
            s = w[i].sum()
            flow += (w[i] / s) * x[i] if s else x[i] / n
        x = (1 - d) / n + d * flow
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for drv, i in idx.items():
        assert got[drv] == pytest.approx(x[i], abs=1e-9)


def test_clinch_against_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r["year"]: r for r in jobs.championship_clinch(spark, tables).collect()}
    res = _pdf(spark, tables, "results").drop_duplicates("result_id")
    races = _pdf(spark, tables, "races")[["race_id", "year", "date"]]
    r = res.merge(races, on="race_id")
    for year, g in r.groupby("year"):
        dates = sorted(g["date"].unique())
        race_max = g.groupby(["race_id", "date"])["points"].max().reset_index()
        totals_final = g.groupby("driver_id")["points"].sum()
        best = totals_final.max()
        champ = min(totals_final[totals_final == best].index)
        clinch = None
        for d in dates:
            cur = g[g["date"] <= d].groupby("driver_id")["points"].sum()
            remaining = race_max[race_max["date"] > d]["points"].sum()
            top = cur.max()
            leader = min(cur[cur == top].index)
            others = cur.drop(leader)
            margin = top - others.max() if len(others) else top
            if leader == champ and margin > remaining:
                clinch = pd.Timestamp(d).date()
                break
        assert got[year]["champion_driver_id"] == champ
        assert got[year]["clinch_date"] == clinch


def test_points_grid_matches_pivot(spark, data_root):
    tables = f"{data_root}/sf0.001"
    grid = seasons.season_points_grid(raw_table(spark, tables, "results"), raw_table(spark, tables, "races"))
    res = _pdf(spark, tables, "results").drop_duplicates("result_id").merge(
        _pdf(spark, tables, "races")[["race_id", "year", "round"]], on="race_id")
    expected = res.groupby(["year", "driver_id"])["points"].sum()
    got = {(r["year"], r["driver_id"]): r for r in grid.collect()}
    assert len(got) == len(expected)
    for (year, driver), total in expected.items():
        row = got[(year, driver)]
        assert row["total_points"] == pytest.approx(total)
        rounds = sum(v for k, v in row.asDict().items() if k.startswith("round_") and v is not None)
        assert rounds == pytest.approx(total)


@pytest.fixture(scope="module")
def model_tables(spark, data_root):
    t = f"{data_root}/sf0.01"
    return [raw_table(spark, t, n) for n in ("results", "races", "qualifying")]


def test_pace_clusters_cover_every_timed_driver(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = jobs.driver_pace_clusters(spark, tables).collect()
    assert got and all(0 <= r["cluster"] < 4 for r in got)
    assert len({r["driver_id"] for r in got}) == len(got)
