"""Batch entry points over a directory of raw tables (one Parquet file each).

Every function here takes a SparkSession and the directory holding the raw
snapshot tables (`circuits.parquet`, `races.parquet`, ...), runs one job over the
whole tables and returns its result as a DataFrame. Jobs that store tables
write them below a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import careers, explore, ingest, laps, pits, presentation, quality, seasons, tyres
from paddock.sources import files, versions
from paddock.session import fresh_folder
from paddock.sources.tables import raw_table, raw_tables

log = logging.getLogger(__name__)

PRESENTATION_INPUTS = ("circuits", "races", "constructors", "drivers", "results")


def _processed(spark: SparkSession, tables_dir: str, names=PRESENTATION_INPUTS) -> str:
    """Ingest the named raw snapshot tables into a fresh processed layer."""
    root = fresh_folder(spark, "processed")
    for name in names:
        ingest.write(name, ingest.shape(name, raw_table(spark, tables_dir, name)), root)
    return root


def _presentation(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Store race_results built from the snapshot's five tables in their
    processed form. The processed shapes are applied inside the same plan, so
    only race_results itself is written."""
    shaped = {n: ingest.shape(n, raw_table(spark, tables_dir, n)) for n in PRESENTATION_INPUTS}
    table = presentation.race_results(
        shaped["results"], shaped["races"], shaped["circuits"], shaped["drivers"], shaped["constructors"]
    )
    root = fresh_folder(spark, "presentation")
    return presentation.store_race_results(spark, table, root), root


def build_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored presentation race_results table built from the snapshot."""
    return _presentation(spark, tables_dir)[0]


def driver_standings(spark: SparkSession, tables_dir: str, season: int | None = None) -> DataFrame:
    _, root = _presentation(spark, tables_dir)
    return presentation.build_driver_standings(spark, root, season)


def constructor_standings(spark: SparkSession, tables_dir: str, season: int | None = None) -> DataFrame:
    _, root = _presentation(spark, tables_dir)
    return presentation.build_constructor_standings(spark, root, season)


def race_classification(spark: SparkSession, tables_dir: str, season: int = 2024,
                        race_name: str = "Twenty-Four Hours of Saltpine") -> DataFrame:
    rr, _ = _presentation(spark, tables_dir)
    return presentation.race_classification(rr, season, race_name)


def standings_at_points(spark: SparkSession, tables_dir: str, points: float = 25.0) -> DataFrame:
    _, root = _presentation(spark, tables_dir)
    return presentation.standings_at_points(presentation.build_driver_standings(spark, root), points)


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, root = _presentation(spark, tables_dir)
    return presentation.season_champions(
        presentation.build_driver_standings(spark, root),
        presentation.build_constructor_standings(spark, root),
    )


def refresh_all(spark: SparkSession, tables_dir: str, label: str = "") -> DataFrame:
    """The whole pipeline from the raw snapshot: eight processed tables, then
    race_results and both standings for all seasons; rows written per table."""
    return presentation.refresh_all(
        spark, tables_dir, fresh_folder(spark, "processed"), fresh_folder(spark, "presentation"),
        label, sources=raw_tables(spark, tables_dir),
    )


# --- analytics over the raw tables ------------------------------------------



def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [raw_table(spark, tables_dir, n) for n in names]


def driver_standings_by_id(spark, tables_dir):
    return seasons.driver_standings_by_id(*_t(spark, tables_dir, "results", "races"))


def constructor_standings_by_id(spark, tables_dir):
    return seasons.constructor_standings_by_id(*_t(spark, tables_dir, "results", "races"))


def rescore_standings(spark, tables_dir):
    return seasons.rescore_standings(*_t(spark, tables_dir, "results", "races"))


def standings_progression(spark, tables_dir):
    return seasons.standings_progression(*_t(spark, tables_dir, "results", "races"))


def championship_leader_by_date(spark, tables_dir):
    return seasons.championship_leader_by_date(*_t(spark, tables_dir, "results", "races"))


def championship_clinch(spark, tables_dir):
    return seasons.championship_clinch(*_t(spark, tables_dir, "results", "races"))


def points_by_nationality_rollup(spark, tables_dir):
    return seasons.points_by_nationality_rollup(*_t(spark, tables_dir, "results", "races", "drivers"))


def season_points_grid(spark, tables_dir):
    return seasons.season_points_grid(*_t(spark, tables_dir, "results", "races"))


def race_calendar(spark, tables_dir):
    return seasons.race_calendar(*_t(spark, tables_dir, "races", "circuits"))


def race_summary(spark, tables_dir):
    return seasons.race_summary(*_t(spark, tables_dir, "results", "races"))


def circuit_statistics(spark, tables_dir):
    return seasons.circuit_statistics(*_t(spark, tables_dir, "circuits", "races", "results"))


def constructor_reliability(spark, tables_dir):
    return seasons.constructor_reliability(*_t(spark, tables_dir, "results", "races"))


def approx_distinct_drivers(spark, tables_dir):
    return seasons.approx_distinct_drivers(*_t(spark, tables_dir, "results", "lap_times", "races"))


def first_wins(spark, tables_dir):
    return careers.first_wins(*_t(spark, tables_dir, "results", "races"))


def youngest_winners(spark, tables_dir):
    return careers.youngest_winners(*_t(spark, tables_dir, "results", "races", "drivers"))


def driver_career_summary(spark, tables_dir):
    return careers.driver_career_summary(*_t(spark, tables_dir, "results", "races", "qualifying"))


def longest_win_streak(spark, tables_dir):
    return careers.longest_win_streak(*_t(spark, tables_dir, "results", "races"))


def driver_team_spells(spark, tables_dir):
    return careers.driver_team_spells(*_t(spark, tables_dir, "results", "races"))


def rolling_form(spark, tables_dir):
    return careers.rolling_form(*_t(spark, tables_dir, "results", "races"))


def grid_to_finish(spark, tables_dir):
    return careers.grid_to_finish(*_t(spark, tables_dir, "results"))


def grid_penalties(spark, tables_dir):
    return careers.grid_penalties(*_t(spark, tables_dir, "qualifying", "results"))


def pole_to_win(spark, tables_dir):
    return careers.pole_to_win(*_t(spark, tables_dir, "qualifying", "results", "races"))


def wins_by_grid_slot(spark, tables_dir):
    return careers.wins_by_grid_slot(*_t(spark, tables_dir, "results"))


def qualifying_best_lap(spark, tables_dir):
    return careers.qualifying_best_lap(*_t(spark, tables_dir, "qualifying"))


def lap_chart_positions(spark, tables_dir):
    return laps.lap_chart_positions(*_t(spark, tables_dir, "lap_times"))


def gap_to_leader(spark, tables_dir):
    return laps.gap_to_leader(*_t(spark, tables_dir, "lap_times"))


def laps_led(spark, tables_dir):
    return laps.laps_led(*_t(spark, tables_dir, "lap_times"))


def lap_position_changes(spark, tables_dir):
    return laps.lap_position_changes(*_t(spark, tables_dir, "lap_times"))


def driver_race_pace(spark, tables_dir):
    return laps.driver_race_pace(*_t(spark, tables_dir, "lap_times", "pit_stops"))


def lap_time_outliers(spark, tables_dir):
    return laps.lap_time_outliers(*_t(spark, tables_dir, "lap_times"))


def lap_time_text_to_ms(spark, tables_dir):
    return laps.lap_time_text_to_ms(*_t(spark, tables_dir, "lap_times"))


def circuit_lap_record(spark, tables_dir):
    return laps.circuit_lap_record(*_t(spark, tables_dir, "lap_times", "races"))


def stint_lengths(spark, tables_dir):
    return laps.stint_lengths(*_t(spark, tables_dir, "pit_stops", "results"))


def stint_degradation(spark, tables_dir):
    return laps.stint_degradation(*_t(spark, tables_dir, "lap_times", "pit_stops", "results"))


def approx_lap_time_quantiles(spark, tables_dir):
    return laps.approx_lap_time_quantiles(*_t(spark, tables_dir, "lap_times"))


def pit_stop_summary(spark, tables_dir):
    return pits.pit_stop_summary(*_t(spark, tables_dir, "pit_stops"))


def fastest_pit_stops_by_season(spark, tables_dir):
    return pits.fastest_pit_stops_by_season(*_t(spark, tables_dir, "pit_stops", "races"))


def pit_duration_to_ms(spark, tables_dir):
    return pits.pit_duration_to_ms(*_t(spark, tables_dir, "pit_stops"))


def orphan_references(spark, tables_dir):
    return quality.orphan_references(raw_tables(spark, tables_dir))


def table_profile(spark, tables_dir):
    return quality.table_profile(raw_tables(spark, tables_dir))


def clean_driver_names(spark, tables_dir):
    return quality.clean_driver_names(*_t(spark, tables_dir, "drivers"))


def lap_count_reconciliation(spark, tables_dir):
    return quality.lap_count_reconciliation(*_t(spark, tables_dir, "results", "lap_times"))


def race_time_reconciliation(spark, tables_dir):
    return quality.race_time_reconciliation(*_t(spark, tables_dir, "results", "lap_times"))


def dedupe_lap_times(spark, tables_dir):
    """Store lap times with one row per (race_id, driver_id, lap)."""
    path = fresh_folder(spark, "lap_times_distinct")
    table = laps.distinct_laps(*_t(spark, tables_dir, "lap_times"))
    files.write_table(table, path)
    return files.read_parquet(spark, path, table.schema)


def quarantine_results(spark, tables_dir, label: str = ""):
    """Validate raw results: valid rows become the processed results table,
    broken ones go to a quarantine table with their reason."""
    results, races, drivers, constructors = _t(spark, tables_dir, "results", "races", "drivers", "constructors")
    classified = quality.classify_results(results, races, drivers, constructors).checkpoint(eager=True)
    processed = fresh_folder(spark, "processed")
    valid = ingest.store(
        spark, "results", ingest.shape("results", classified.where("valid").select(*results.columns), label),
        processed,
    )
    quarantine_path = fresh_folder(spark, "results_quarantine")
    bad = classified.where(~F.col("valid")).drop("valid")
    files.write_table(bad, quarantine_path)
    stored_bad = files.read_parquet(spark, quarantine_path, bad.schema)
    return valid.select("result_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")).unionByName(
        stored_bad.select("result_id", F.lit(False).alias("valid"), "reason")
    )


def profile_races_untyped(spark, tables_dir):
    return explore.profile_races_untyped(spark, *_t(spark, tables_dir, "races"), fresh_folder(spark, "raw"))


def infer_driver_schema(spark, tables_dir):
    return explore.infer_driver_schema(spark, *_t(spark, tables_dir, "drivers"), fresh_folder(spark, "raw"))[0]


def raw_format_round_trip(spark, tables_dir):
    return explore.raw_format_round_trip(spark, raw_tables(spark, tables_dir), fresh_folder(spark, "raw"))


def preview_results(spark, tables_dir, n: int = 5):
    processed = _processed(spark, tables_dir, ("results",))
    return explore.preview(presentation.read_processed(spark, processed, "results"), n)


def read_results_partition(spark, tables_dir, race_id: int = 7):
    processed = _processed(spark, tables_dir, ("results",))
    return explore.read_results_partition(spark, ingest.processed_path(processed, "results"), race_id)


# --- streaming jobs run over the snapshot until it is consumed ---------------

def _run_stream(start) -> None:
    query = start()
    query.awaitTermination()


def stream_live_positions(spark, tables_dir):
    from paddock.streaming import jobs as streams

    out, cp = fresh_folder(spark, "live_positions"), fresh_folder(spark, "checkpoint")
    _run_stream(lambda: streams.live_positions(spark, streams.table_glob(tables_dir, "lap_times"), out, cp))
    return versions.read_version(spark, out)


def stream_fastest_lap(spark, tables_dir):
    from paddock.streaming import jobs as streams

    out, cp = fresh_folder(spark, "fastest_lap"), fresh_folder(spark, "checkpoint")
    _run_stream(lambda: streams.fastest_lap(spark, streams.table_glob(tables_dir, "lap_times"), out, cp))
    return versions.read_version(spark, out)


def stream_pit_stop_counts(spark, tables_dir):
    from paddock.streaming import jobs as streams

    out, cp = fresh_folder(spark, "pit_stop_counts"), fresh_folder(spark, "checkpoint")
    _run_stream(lambda: streams.pit_stop_counts(spark, streams.table_glob(tables_dir, "pit_stops"), out, cp))
    return versions.read_version(spark, out)


def stream_dedupe_results(spark, tables_dir):
    from paddock.streaming import jobs as streams

    out, cp = fresh_folder(spark, "results_once"), fresh_folder(spark, "checkpoint")
    _run_stream(lambda: streams.dedupe_results(spark, streams.table_glob(tables_dir, "results"), out, cp))
    return files.read_parquet(spark, out)


def stream_driver_standings(spark, tables_dir):
    from paddock.streaming import jobs as streams

    dims = {n: ingest.shape(n, raw_table(spark, tables_dir, n)) for n in ("races", "circuits", "drivers", "constructors")}
    out, cp = fresh_folder(spark, "driver_standings"), fresh_folder(spark, "checkpoint")
    _run_stream(lambda: streams.driver_standings(spark, streams.table_glob(tables_dir, "results"), dims, out, cp))
    return versions.read_version(spark, out)


# --- ratings and learned models ----------------------------------------------

def driver_beat_rank(spark, tables_dir):
    from paddock.plans import ratings

    return ratings.driver_beat_rank(*_t(spark, tables_dir, "results"))


def _with_report(predictions: DataFrame, report: DataFrame, subject: str) -> DataFrame:
    """Log the model's test error beside that of its baseline (level INFO) and return the predictions."""
    log.info("%s: %s", subject, report.first().asDict())
    return predictions


def predict_finish_position(spark, tables_dir):
    from paddock.plans import models

    preds, report = models.predict_finish_position(*_t(spark, tables_dir, "results", "races", "qualifying"))
    return _with_report(preds, report, "finish position")


def predict_retirement(spark, tables_dir):
    from paddock.plans import models

    preds, report = models.predict_retirement(*_t(spark, tables_dir, "results", "races", "qualifying"))
    return _with_report(preds, report, "retirement")


def driver_pace_clusters(spark, tables_dir):
    from paddock.plans import models

    return models.driver_pace_clusters(*_t(spark, tables_dir, "lap_times", "pit_stops"))


def pit_stop_position_cost(spark, tables_dir):
    return pits.pit_stop_position_cost(*_t(spark, tables_dir, "pit_stops", "lap_times"))


def constructor_points_share(spark, tables_dir):
    return seasons.constructor_points_share(*_t(spark, tables_dir, "results", "races"))


def safety_car_periods(spark, tables_dir):
    return laps.safety_car_periods(*_t(spark, tables_dir, "lap_times", "sprint_laps"))


def undercut_attempts(spark, tables_dir):
    return pits.undercut_attempts(*_t(spark, tables_dir, "pit_stops", "lap_times"))


def tyre_compound_wear(spark, tables_dir):
    return tyres.compound_wear(*_t(spark, tables_dir, "tyres", "pit_stops", "lap_times", "results", "races"))


def points_reconciliation(spark, tables_dir):
    return quality.points_reconciliation(*_t(spark, tables_dir, "results", "races", "circuits", "drivers", "constructors"))
