"""Season jobs on a few rows."""

from paddock.plans import seasons


def test_race_date_without_results_keeps_the_leader(spark):
    races = spark.createDataFrame(
        [(1, 2020, "2020-03-01"), (2, 2020, "2020-03-08"), (3, 2020, "2020-03-15"), (4, 2020, "2020-03-22")],
        "race_id long, year int, date string",
    )
    results = spark.createDataFrame(
        [(1, 2, 7, 25.0), (2, 2, 8, 18.0), (3, 4, 8, 25.0), (4, 4, 7, 0.0)],
        "result_id long, race_id long, driver_id long, points double",
    )
    found = seasons.championship_leader_by_date(results, races).orderBy("race_date").collect()
    assert [(str(r.race_date), r.leader_driver_id, r.leader_points, r.margin) for r in found] == [
        ("2020-03-08", 7, 25.0, 7.0), ("2020-03-15", 7, 25.0, 7.0), ("2020-03-22", 8, 43.0, 18.0),
    ]
