"""Figures over many seasons: history tables, the measured age curve, stat lines against plays, the draft board."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridspark.operators import routes, valuation
from gridspark.plans import catalog, jobs, pipelines
from gridspark.sources.landed import load
from oracle import assert_same_rows

CASES = [
    ("age_curve_from_history", valuation.AGE_CURVE_FROM_HISTORY_SQL),
    ("play_production_reconcile", routes.PLAY_PRODUCTION_RECONCILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        assert assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql) > 0


def test_age_curve_worked_example(spark):
    """One receiver of 23 on 1 September 2021, whose first line was corrected; another without a second season."""
    lines = spark.createDataFrame(
        [("a", 2020, 1, "REG", datetime(2020, 9, 9), 99.0, 0), ("a", 2020, 1, "REG", datetime(2020, 10, 9), 8.0, 4),
         ("a", 2021, 1, "REG", datetime(2021, 9, 9), 10.0, 0), ("a", 2021, 2, "REG", datetime(2021, 9, 16), 20.0, 0),
         ("a", 2021, 20, "POST", datetime(2022, 1, 9), 90.0, 0), ("b", 2021, 1, "REG", datetime(2021, 9, 9), 9.0, 0)],
        "player_id string, season int, week int, season_type string, ingested_at timestamp, fantasy_points double, receptions int")
    people = [("a", "WR", date(1997, 9, 2)), ("a", None, date(1997, 9, 2)), ("b", "WR", date(1990, 1, 1))]
    found = valuation.age_curve_from_history(lines, spark.createDataFrame(people, "gsis_id string, position string, birth_date date"))
    assert [tuple(r) for r in found.collect()] == [("WR", 23, 1, 1.5)]


def test_repeated_line_raises_the_gap_and_repeated_play_does_not(spark):
    play = ("g", 1, 2020, "a", 1, 12)
    plays = spark.createDataFrame([play, play, ("g", 2, 2020, "a", 0, 5)],
                                  "game_id string, play_id long, season int, receiver_player_id string, complete_pass int, yards_gained int")
    lines = spark.createDataFrame([(2020, "a", 2, 12), (2020, "a", 2, 12), (2020, None, 9, 9), (2020, "b", 1, 3)],
                                  "season int, player_id string, targets long, receiving_yards long")
    found = routes.play_production_reconcile(plays, routes.receiving_production(lines))
    assert sorted(tuple(r) for r in found.collect()) == [(2020, "a", 2, 4, 2, 12, 24, 12), (2020, "b", 0, 1, 1, 0, 3, 3)]


def test_draft_board_counts_a_traded_players_production_once(spark):
    board = spark.createDataFrame([("a", "Al", 1, "WR", 9), ("x", "Bo", 2, "WR", 5), ("x", "Cy", 3, "WR", 1)],
                                  "player_id string, player_name string, rank long, position string, auction_value long")
    opportunity = spark.createDataFrame([("a", 4.0, 3.0), ("a", 6.0, 5.0)], "player_id string, total_fantasy_points double, total_fantasy_points_exp double")
    production = spark.createDataFrame([(2025, "a", 10, 90), (2025, "x", 1, 7)], "season int, gsis_id string, targets long, receiving_yards long")
    run = spark.createDataFrame([("a", "T1", 40.0), ("a", "T2", 20.0), ("x", "T1", 49.0)], "gsis_id string, team string, routes_est double")
    found = {r.rank: tuple(r)[5:] for r in valuation.draft_board(board, opportunity, production, run).collect()}
    assert found == {
        1: (2, 10.0, 8.0, 10, 90, 60.0, 1.5, False),
        2: (None, None, None, 1, 7, 49.0, None, True),
        3: (None, None, None, 1, 7, 49.0, None, True),
    }


def test_backfill_counts_equal_the_curated_tables(spark, sf001):
    ns = catalog.fresh_namespace(spark, "t_history")
    found = {(r.table_name, r.season): r.row_count for r in pipelines.history_backfill(spark, sf001, ns, [2025, 1999, 2024]).collect()}
    assert len(found) == 12 and found["snap_counts_history", 1999] == 0
    assert found["player_stats_history", 2024] == jobs.curate_weekly_stats(spark, sf001, 2024).count()
    assert found["nextgen_stats_history", 2025] == jobs.curate_tracking_stats(spark, sf001, 2025).count()
    kept = catalog.fresh_table(spark, ns, "player_stats_history").where("season = 2025")
    fresh = jobs.curate_weekly_stats(spark, sf001, 2025)
    assert kept.exceptAll(fresh).isEmpty() and fresh.exceptAll(kept).isEmpty()


def test_replacing_a_season_leaves_the_others_alone(spark, sf001):
    ns = catalog.fresh_namespace(spark, "t_history")
    snaps = load(spark, sf001, "game_snaps").select("season", "game_id", "week")
    catalog.replace_seasons(snaps, ns, "snaps", [2020, 2021, 2022])
    files = lambda season: set(catalog.fresh_table(spark, ns, "snaps").where(F.col("season") == season).inputFiles())
    before, old = files(2021), files(2020)
    catalog.replace_seasons(snaps.where("week = 1 AND season <> 2022"), ns, "snaps", [2022, 2020])
    assert files(2021) == before and files(2020).isdisjoint(old)
    held = catalog.fresh_table(spark, ns, "snaps")
    assert held.columns == snaps.columns and held.where("season = 2022").isEmpty()
    assert held.where("season = 2020").count() == snaps.where("season = 2020 AND week = 1").count() > 0


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.01"])
def test_forecast_beats_the_last_mean(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    weekly, registry = load(spark, base, "weekly_player_stats"), load(spark, base, "player_registry")
    error = valuation.forecast_error(jobs.season_points_forecast(spark, base), weekly, registry, 2025).first()
    assert error.forecast <= 0.9 * error.last_avg


def test_forecast_learns_nothing_from_its_own_season_on(spark, sf001):
    weekly, registry = load(spark, sf001, "weekly_player_stats"), load(spark, sf001, "player_registry")
    forecast = lambda lines: {r.player_id: tuple(r) for r in valuation.season_points_forecast(lines, registry, [2024]).collect()}
    later = F.when(F.col("season") >= 2024, 1000.0).otherwise(F.col("fantasy_points"))
    known = forecast(weekly)
    assert known and all(math.isfinite(r[-1]) for r in known.values())
    for changed in (weekly.where("season < 2024"), weekly.withColumn("fantasy_points", later), weekly.union(weekly)):
        found = forecast(changed)
        assert found.keys() == known.keys() and all(found[k] == pytest.approx(known[k]) for k in known)


def test_forecast_without_earlier_seasons(spark, sf001):
    weekly, registry = load(spark, sf001, "weekly_player_stats").where("season = 2023"), load(spark, sf001, "player_registry")
    found = valuation.season_points_forecast(weekly, registry, [2024]).collect()
    assert found and all(r.forecast == r.last_avg for r in found)
