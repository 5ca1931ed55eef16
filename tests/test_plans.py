"""Physical plan shapes: limits trimmed before shuffles, filters pushed to scans, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from gridspark.plans import jobs


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["weekly_top_scorers", "replacement_levels"])
def test_group_limit_runs_before_the_shuffle(static_plans, sf001, name):
    lines = [l for l in _plan(getattr(jobs, name)(static_plans, sf001)).splitlines()
             if "WindowGroupLimit" in l or "Exchange hashpartitioning" in l]
    limits = [i for i, l in enumerate(lines) if "WindowGroupLimit" in l]
    # One limit above the exchange (final) and one below it (partial, per map partition).
    assert len(limits) >= 2 and "Exchange" in lines[limits[0] + 1] and limits[1] == limits[0] + 2


@pytest.mark.parametrize("name", [
    "route_efficiency", "curate_weekly_stats", "season_fantasy_totals", "projection_table",
    "auction_pricing", "name_match_lookup", "weekly_stats_with_platform_ids",
])
def test_no_python_evaluation(static_plans, sf001, name):
    assert "Python" not in _plan(getattr(jobs, name)(static_plans, sf001))


@pytest.mark.parametrize("name,table_filter", [
    ("curate_snap_counts", r"EqualTo\(season,2025\)"),
    ("curate_weekly_stats", r"EqualTo\(season,2025\)"),
    ("team_dropbacks", r"In\(season"),
])
def test_season_filter_is_pushed(static_plans, sf001, name, table_filter):
    assert re.search(r"PushedFilters: \[[^\]]*" + table_filter, _plan(getattr(jobs, name)(static_plans, sf001)))
