"""Season summaries against reference SQL; sketches against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridspark.operators import seasonal
from gridspark.plans import jobs
from gridspark.sources.landed import load
from oracle import assert_same_rows

CASES = [
    ("season_fantasy_totals", seasonal.SEASON_FANTASY_TOTALS_SQL),
    ("weekly_top_scorers", seasonal.WEEKLY_TOP_SCORERS_SQL),
    ("target_share_season", seasonal.TARGET_SHARE_SEASON_SQL),
    ("snap_share_season", seasonal.SNAP_SHARE_SEASON_SQL),
    ("dropback_rate_by_team", seasonal.DROPBACK_RATE_BY_TEAM_SQL),
    ("venue_dropback_rate", seasonal.VENUE_DROPBACK_RATE_SQL),
    ("tracking_receiving_reconcile", seasonal.TRACKING_RECEIVING_RECONCILE_SQL),
    ("opportunity_over_expected_season", seasonal.OPPORTUNITY_OVER_EXPECTED_SEASON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] not in (
    "season_fantasy_totals", "weekly_top_scorers", "target_share_season")])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_distinct_estimate_within_five_percent(spark, sf001):
    est = jobs.approx_distinct_players_per_team(spark, sf001)
    exact = load(spark, sf001, "game_snaps").groupBy("season", "team").agg(
        F.count_distinct("pfr_player_id").alias("n"))
    joined = est.join(exact, ["season", "team"])
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("players_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def _rank_ok(values: list[float], picked: float, q: float) -> bool:
    n = len(values)
    values = sorted(values)
    target = q * n
    tol = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= tol for r in ranks)


def test_weekly_quantiles_are_present_values_near_target_rank(spark, odd):
    out = {(r.season, r.position): r for r in jobs.approx_weekly_points_quantiles(spark, odd).collect()}
    weekly = load(spark, odd, "weekly_player_stats").where(
        F.col("fantasy_points_ppr").isNotNull() & ~F.isnan("fantasy_points_ppr"))
    groups = {}
    for r in weekly.select("season", "position", "fantasy_points_ppr").collect():
        groups.setdefault((r.season, r.position), []).append(r.fantasy_points_ppr)
    assert set(out) == set(groups)
    for key, values in groups.items():
        row = out[key]
        assert row.rows == len(values)
        for q, picked in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(values, picked, q), (key, q)


def test_route_quantiles_near_target_rank(spark, sf001):
    routes = jobs.route_efficiency(spark, sf001).where(F.col("yprr_est").isNotNull())
    groups = {}
    for r in routes.select("season", "position", "yprr_est").collect():
        groups.setdefault((r.season, r.position), []).append(r.yprr_est)
    for r in jobs.approx_route_quantiles(spark, sf001).collect():
        values = groups[(r.season, r.position)]
        assert r.rows == len(values)
        assert _rank_ok(values, r.yprr_p50, 0.5) and _rank_ok(values, r.yprr_p90, 0.9)


def test_position_percentile_brute_force(spark, sf001):
    rows = jobs.route_efficiency_position_percentile(spark, sf001).collect()
    groups = {}
    for r in rows:
        if r.yprr_est is not None:
            groups.setdefault((r.season, r.position), []).append(r.yprr_est)
    for r in rows:
        values = groups.get((r.season, r.position), [])
        if r.yprr_est is None:
            assert r.yprr_rank is None
            continue
        rank = 1 + sum(v > r.yprr_est for v in values)
        n = len(values)
        assert r.yprr_rank == rank
        assert r.yprr_pct == pytest.approx(1.0 if n == 1 else (n - rank) / (n - 1))


def test_top_scorers_keep_ties_at_the_cut(spark):
    from datetime import datetime, timezone
    now = datetime(2025, 9, 1, tzinfo=timezone.utc)
    pts = [20.0 - i for i in range(11)] + [5.0, 5.0, 5.0, 1.0]
    df = spark.createDataFrame(
        [(f"p{i}", 2025, 1, "WR", "REG", p, now) for i, p in enumerate(pts)],
        "player_id string, season int, week int, position string, season_type string, fantasy_points_ppr double, ingested_at timestamp",
    )
    out = seasonal.weekly_top_scorers(df)
    assert out.count() == 14
    assert out.where(F.col("rank") == 12).count() == 3
