"""Route efficiency: each step against reference SQL, plus worked examples on built rows."""

from __future__ import annotations

import re
from itertools import takewhile

import pytest
from pyspark.sql import Row

from gridspark.operators import routes
from gridspark.plans import jobs, published
from oracle import assert_same_rows

CASES = [
    ("team_dropbacks", routes.TEAM_DROPBACKS_SQL),
    ("pfr_gsis_crosswalk", routes.PFR_GSIS_CROSSWALK_SQL),
    ("estimated_routes", routes.ESTIMATED_ROUTES_SQL),
    ("receiving_production", routes.RECEIVING_PRODUCTION_SQL),
    ("route_efficiency", routes.ROUTE_EFFICIENCY_SQL),
    ("traded_player_route_rows", routes.TRADED_PLAYER_ROUTE_ROWS_SQL),
    ("unmatched_snap_players", routes.UNMATCHED_SNAP_PLAYERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sql, folder):
    base = f"{data_dir}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, sql)


# The built rows below (teams, games, players) are made up for the tests.
PLAY_SCHEMA = "season int, week int, game_id string, posteam string, pass_attempt int, sack int"
SNAP_SCHEMA = ("season int, week int, game_id string, team string, pfr_player_id string, player string, "
               "position string, offense_pct double")
REG_SCHEMA = "gsis_id string, pfr_id string, display_name string, position string"
WEEKLY_SCHEMA = "season int, week int, player_id string, targets long, receiving_yards long"


def test_dropback_flags(spark):
    flags = [(1, 0), (0, 1), (1, 1), (None, 1), (0, 0), (None, 0), (None, None)]
    plays = spark.createDataFrame([(2020, 1, "g", "AAA", a, s) for a, s in flags], PLAY_SCHEMA)
    got = routes.team_dropbacks(plays, [2020]).collect()
    assert [(r.team, r.team_dropbacks) for r in got] == [("AAA", 4)]


def test_null_posteam_is_its_own_group(spark):
    plays = spark.createDataFrame([(2020, 1, "g", None, 1, 0), (2020, 1, "g", "AAA", 1, 0)], PLAY_SCHEMA)
    got = {r.team: r.team_dropbacks for r in routes.team_dropbacks(plays, [2020]).collect()}
    assert got == {None: 1, "AAA": 1}


def test_crosswalk_keeps_lowest_id(spark):
    reg = spark.createDataFrame(
        [("G2", "P1", "B"), ("G1", "P1", "A"), (None, "P2", "C"), ("G3", None, "D")],
        "gsis_id string, pfr_id string, display_name string",
    )
    got = [tuple(r) for r in routes.pfr_gsis_crosswalk(reg).collect()]
    assert got == [("P1", "G1", "A")]


def _route_inputs(spark, snaps, plays, reg, weekly):
    return (
        spark.createDataFrame(snaps, SNAP_SCHEMA), spark.createDataFrame(plays, PLAY_SCHEMA),
        spark.createDataFrame(reg, REG_SCHEMA), spark.createDataFrame(weekly, WEEKLY_SCHEMA),
    )


def test_half_route_rounds_to_even(spark):
    plays = [(2020, 1, "g1", "AAA", 1, 0)] * 101
    snaps = [(2020, 1, "g1", "AAA", "P1", "X", "WR", 0.5)]
    reg = [("G1", "P1", "X", "WR")]
    weekly = [(2020, 1, "G1", 10, 100)]
    out = routes.route_efficiency(*_route_inputs(spark, snaps, plays, reg, weekly), [2020], 50).collect()
    assert len(out) == 1 and out[0].routes_est == 50.0 and out[0].games == 1


def test_traded_player_divides_season_by_each_team(spark):
    plays = ([(2020, 1, "g1", "AAA", 1, 0)] * 40 + [(2020, 2, "g2", "AAA", 1, 0)] * 30
             + [(2020, 9, "g3", "BBB", 1, 0)] * 50)
    snaps = [
        (2020, 1, "g1", "AAA", "P1", "X", "WR", 0.8),
        (2020, 2, "g2", "AAA", "P1", "X", "WR", 0.9),
        (2020, 9, "g3", "BBB", "P1", "X", "WR", 1.0),
    ]
    reg = [("G1", "P1", "X", "WR")]
    weekly = [(2020, 1, "G1", 15, 200)]
    out = routes.route_efficiency(*_route_inputs(spark, snaps, plays, reg, weekly), [2020], 50).collect()
    got = {r.team: (r.games, r.routes_est, r.yprr_est, r.target_rate_est) for r in out}
    assert got == {"AAA": (2, 59.0, 3.39, 0.254), "BBB": (1, 50.0, 4.0, 0.3)}


def test_zero_routes_give_null_ratios(spark):
    plays = [(2020, 1, "g1", "AAA", 1, 0)]
    snaps = [(2020, 1, "g1", "AAA", "P1", "X", "TE", None)]
    reg = [("G1", "P1", "X", "TE")]
    weekly = [(2020, 1, "G1", None, None)]
    out = routes.route_efficiency(*_route_inputs(spark, snaps, plays, reg, weekly), [2020], 0).collect()
    assert [(r.routes_est, r.targets, r.yprr_est, r.target_rate_est) for r in out] == [(0.0, 0, None, None)]


def test_season_filter_reaches_the_scan(spark, sf001):
    plan = jobs.route_efficiency(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*In\(season", plan)
    assert "Python" not in plan


def test_feeds_stored_together_join_without_a_shuffle(spark, sf001):
    """Broadcasts are off, so that the tables join here as large ones do."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        estimate = published.colocated_route_estimate(spark, sf001)
        plan = estimate._jdf.queryExecution().executedPlan().toString().splitlines()
        assert_same_rows(estimate, sf001, routes.ESTIMATED_ROUTES_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    depth = lambda line: re.search(r"[A-Za-z]", line).start()
    join = next(i for i, line in enumerate(plan) if re.search(r"SortMergeJoin \[season#\d+, week", line))
    inputs = list(takewhile(lambda line: depth(line) > depth(plan[join]), plan[join + 1 :]))
    assert sum("FileScan" in line for line in inputs) == 2 and not any("Exchange" in line for line in inputs)
