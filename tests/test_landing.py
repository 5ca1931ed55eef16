"""Cleanup of landed feeds: copies, latest versions, quarantines, late arrivals."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridspark.operators import landing, seasonal
from gridspark.plans import jobs
from gridspark.sources.landed import load
from oracle import assert_same_rows

CASES = [
    ("plays_dedup", landing.PLAYS_DEDUP_SQL),
    ("weekly_points_quarantine", landing.WEEKLY_QUARANTINE_SQL),
    ("late_game_arrivals", landing.LATE_GAME_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sql, folder):
    base = f"{data_dir}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, sql)


def test_latest_matches_sql_without_ties(spark, sf001):
    assert_same_rows(jobs.weekly_stats_latest(spark, sf001), sf001, landing.WEEKLY_LATEST_SQL)


def test_latest_on_odd_rows_is_one_of_the_newest(spark, odd):
    weekly = load(spark, odd, "weekly_player_stats")
    latest = landing.latest_weekly_lines(weekly)
    key = ["season", "week", "player_id"]
    newest = weekly.where(F.col("player_id").isNotNull()).groupBy(*key).agg(F.max("ingested_at").alias("m"))
    assert latest.count() == newest.count()
    assert latest.join(newest, key).where(F.col("ingested_at") != F.col("m")).count() == 0
    # Every output row is a landed row, taken whole.
    assert latest.exceptAll(weekly).count() == 0


def test_late_correction_wins_and_old_version_loses(spark):
    schema = "player_id string, season int, week int, receiving_yards long, ingested_at timestamp"
    t = lambda d: datetime(2025, 9, d, tzinfo=timezone.utc)
    df = spark.createDataFrame(
        [("A", 2025, 1, 10, t(3)), ("A", 2025, 1, 12, t(9)), ("A", 2025, 1, 11, t(5)), (None, 2025, 1, 7, t(1))], schema
    )
    got = [(r.player_id, r.receiving_yards) for r in landing.latest_weekly_lines(df).collect()]
    assert got == [("A", 12)]


def test_quarantine_reasons(spark):
    schema = ("player_id string, player_display_name string, season int, week int, recent_team string, "
              "ingested_at timestamp, fantasy_points_ppr double")
    now = datetime(2025, 9, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([
        (None, "a", 2025, 1, "T", now, None), ("x", "b", 2025, 1, "T", now, float("nan")),
        ("y", "c", 2025, 1, "T", now, None), ("z", "d", 2025, 1, "T", now, 3.0),
    ], schema)
    got = sorted((r.player_display_name, r.reason) for r in landing.weekly_quarantine(df).collect())
    assert got == [("a", "null_player_id"), ("b", "missing_points"), ("c", "missing_points")]


def test_late_arrival_threshold_is_168_hours(spark):
    schema = "game_id string, game_date date, ingested_at timestamp"
    d = datetime(2025, 9, 7).date()
    df = spark.createDataFrame([
        ("on_time", d, datetime(2025, 9, 14, 0, 0, tzinfo=timezone.utc)),
        ("late", d, datetime(2025, 9, 14, 0, 0, 1, tzinfo=timezone.utc)),
        ("late", d, datetime(2025, 9, 20, tzinfo=timezone.utc)),
    ], schema)
    got = [(r.game_id, r.lag_days) for r in landing.late_game_arrivals(df).collect()]
    assert got == [("late", 7)]
