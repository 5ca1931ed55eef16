"""The auction queries over a small league worked out by hand. All players are made up."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest

from gridspark.plans import jobs, published
from gridspark.sources.landed import load

STATS = {"season_type": "regular", "fetched_at": datetime(2026, 7, 1)}
PROJECTED = [
    {"sleeper_id": "1", "season": 2026, "stats_json": '{"pts_ppr": 1, "rec_yd": 1000}'},  # 100.0 points, x 1.07 at 25
    {"sleeper_id": "2", "season": 2026, "stats_json": '{"pts_ppr": 1, "rec_yd": "500"}'},  # 50.0, x 1.00 at 27
    {"sleeper_id": "3", "season": 2026, "stats_json": '{"pts_ppr": 1, "pass_td": 50}'},  # 200.0, x 0.96 at 29
    {"sleeper_id": "4", "season": 2026, "stats_json": '{"pts_ppr": 1, "pass_td": 25.0}'},  # 100.0, x 1.00 at 27
    {"sleeper_id": "8", "season": 2026, "stats_json": '{"pts_ppr": 1}'},
    {"sleeper_id": "9", "season": 2026, "stats_json": '{"pts_ppr": 1}'},
    {"sleeper_id": "1", "season": 2025, "stats_json": '{"pts_ppr": 1, "rec_yd": 1000}'},
]
DIRECTORY = [
    {"sleeper_id": "1", "gsis_id": "G1", "first_name": "Ab", "last_name": "One", "position": "WR", "age": 25.0},
    {"sleeper_id": "2", "gsis_id": "G2", "first_name": "Bc", "last_name": "Two", "position": "WR", "age": 27.0},
    {"sleeper_id": "3", "gsis_id": "G3", "first_name": "Cd", "last_name": "Three", "position": "QB", "age": 29.0},
    {"sleeper_id": "4", "first_name": "De", "last_name": "Four", "position": "QB", "age": 27.0},
    {"sleeper_id": "8"},
]
LINE = {"player_id": "G1", "season": 2025, "season_type": "REG", "ingested_at": datetime(2025, 12, 1)}
WEEKS = [
    LINE | {"week": 1, "fantasy_points": 10.0, "receptions": 4}, LINE | {"week": 2, "fantasy_points": 20.0, "receptions": 6},
    LINE | {"week": 19, "season_type": "POST", "fantasy_points": 99.0, "receptions": 9},
]


@pytest.fixture
def league(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(name, rows):
        schema = load(spark, sf001, name).schema
        rows = [tuple(row.get(column) for column in schema.names) for row in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    land("season_projections", [p | STATS for p in PROJECTED])
    land("fantasy_directory", DIRECTORY)
    land("player_registry", [])
    land("weekly_player_stats", WEEKS)
    return folder, land


def rows(df, *columns):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns or df.columns).collect())


def test_board(spark, league):
    folder, _ = league
    # Levels are the lowest value of each position, 100 and 50. Above them: (192 - 100) x 1.5 = 138 and 107 - 50 = 57.
    assert rows(jobs.value_over_replacement(spark, folder), "rank", "sleeper_id", "vor_adj") == [(1, "3", 138.0), (2, "1", 57.0), (3, "4", 0.0), (4, "2", 0.0)]
    # 1 + 2700 x 138/195 = 1912 and 790; the missing 296 dollars go to the first.
    prices = [("3", "G3", 2208), ("1", "G1", 790), ("4", "SL_4", 1), ("2", "G2", 1)]
    assert rows(jobs.auction_pricing(spark, folder), "sleeper_id", "gsis_id", "auction_value") == sorted(prices)
    assert rows(published.auction_refresh(spark, folder), "player_id", "auction_value") == sorted(p[1:] for p in prices)
    assert rows(jobs.auction_tier_summary(spark, folder)) == [("TIER 1", "Elite / anchor", 2, 2998), ("TIER 6", "Min-value / stash", 2, 2)]
    assert rows(jobs.position_budget_share(spark, folder)) == [("QB", 2, 2209, 0.736333), ("WR", 2, 791, 0.263667)]


def test_checks_around_the_board(spark, league):
    folder, _ = league
    assert rows(jobs.age_adjustment_impact(spark, folder)) == [("QB", 2, 300.0, 292.0, 0.98), ("WR", 2, 150.0, 157.0, 1.035)]
    assert rows(jobs.unmatched_projections(spark, folder)) == [("8", "empty"), ("9", "unknown")]
    # 30 points and 10 receptions at half a point; the post-season does not count.
    assert rows(jobs.projection_accuracy(spark, folder)) == [("1", "G1", "WR", 100.0, 35.0, -65.0)]
    assert rows(jobs.projection_table_2025(spark, folder), "sleeper_id", "resolved_id", "branch") == [("1", "G1", "own")]


def test_every_query_follows_new_projections(spark, league):
    folder, land = league
    queries = [jobs.resolved_projection_ids, jobs.value_over_replacement, jobs.auction_pricing, jobs.auction_values]
    assert [q(spark, folder).count() for q in queries] == [4] * 4
    land("season_projections", [p | STATS for p in PROJECTED[:2]])
    assert [q(spark, folder).count() for q in queries] == [2] * 4


def test_backtest_prices_last_season_twice(spark, sf001):
    rows = {r.sleeper_id: r for r in jobs.auction_backtest(spark, sf001).collect()}
    accuracy = {r.sleeper_id: r.actual_pts for r in jobs.projection_accuracy(spark, sf001).collect()}
    priced = {r.sleeper_id: r.auction_value for r in jobs.auction_pricing(spark, sf001, 2025).collect()}
    assert rows.keys() == accuracy.keys() and len(rows) <= 300
    assert sum(r.profit for r in rows.values()) == 0
    assert {k: r.auction_value for k, r in rows.items()} == priced
    assert all(r.actual_pts == pytest.approx(accuracy[k] or 0, abs=0.006) for k, r in rows.items())
    # More points at a position never cost less.
    for position in ("QB", "RB", "WR", "TE"):
        by_points = sorted((r.actual_pts, r.hindsight_value) for r in rows.values() if r.position == position)
        assert all(a[1] <= b[1] + 1 or a[0] == b[0] for a, b in zip(by_points, by_points[1:-1]))
