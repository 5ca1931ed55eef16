"""Cleaning of landed feeds: re-landed copies, late corrections, quarantines.

Feeds are re-delivered: rows repeat verbatim, stat lines are corrected by a
later landing, some rows cannot be keyed. Deduplication is an aggregation on
the natural key, so copies collapse in the map-side partial aggregate before
anything is shuffled, however many copies one key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.ranking import is_valid_number

PLAY_KEY = ["game_id", "play_id"]
SNAP_KEY = ["game_id", "pfr_player_id"]
WEEKLY_KEY = ["season", "week", "player_id"]


def plays_dedup(plays: DataFrame) -> DataFrame:
    """One row per game and play; rows sharing the key are identical copies.

    Copies are rare, so rows go to their game's partition first and are sorted
    once there, instead of before and after the shuffle.
    """
    return plays.repartition("game_id").dropDuplicates(PLAY_KEY)


PLAYS_DEDUP_SQL = """
SELECT DISTINCT ON (game_id, play_id) * FROM plays
"""


def snaps_dedup(snaps: DataFrame) -> DataFrame:
    """One row per game and player (reference-site id); rows sharing the key are identical."""
    return snaps.dropDuplicates(SNAP_KEY)


SNAPS_DEDUP_SQL = """
SELECT DISTINCT ON (game_id, pfr_player_id) * FROM game_snaps
"""


def latest_weekly_lines(weekly: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """The latest landed version of each season-week-player line.

    Per (season, week, player_id) the row with the greatest ingested_at wins,
    taken whole; among rows sharing that instant the greatest full row wins,
    so the choice is deterministic. Rows with null player_id are left out (see
    `weekly_quarantine`).

    `cluster_by`, a subset of the key, hash-partitions the lines before the
    merge so that a following aggregation on that subset (for example per
    season and player) reuses the partitioning instead of shuffling again.
    """
    keyed = weekly.where(F.col("player_id").isNotNull())
    if cluster_by:
        keyed = keyed.repartition(*cluster_by)
    payload = [c for c in weekly.columns if c not in WEEKLY_KEY and c != "ingested_at"]
    best = keyed.groupBy(*WEEKLY_KEY).agg(F.max(F.struct("ingested_at", *payload)).alias("__best"))
    return best.select(*[
        F.col(c) if c in WEEKLY_KEY else F.col(f"__best.{c}").alias(c) for c in weekly.columns
    ])


WEEKLY_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY season, week, player_id ORDER BY ingested_at DESC) AS rn
  FROM weekly_player_stats WHERE player_id IS NOT NULL)
WHERE rn = 1
"""


def weekly_quarantine(weekly: DataFrame) -> DataFrame:
    """Weekly rows unusable for keying or ranking, each with its reason (repeats kept)."""
    reason = (
        F.when(F.col("player_id").isNull(), F.lit("null_player_id"))
        .when(~is_valid_number(F.col("fantasy_points_ppr")), F.lit("missing_points"))
    )
    return (
        weekly.select("player_display_name", "season", "week", "recent_team", "ingested_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


WEEKLY_QUARANTINE_SQL = """
SELECT player_display_name, season, week, recent_team, ingested_at,
       CASE WHEN player_id IS NULL THEN 'null_player_id' ELSE 'missing_points' END AS reason
FROM weekly_player_stats
WHERE player_id IS NULL OR fantasy_points_ppr IS NULL OR isnan(fantasy_points_ppr)
"""


def late_game_arrivals(plays: DataFrame, lag_days: int = 7) -> DataFrame:
    """Games whose first play row landed more than `lag_days` whole days after the game date.

    Computed on UTC epoch values, so the result does not depend on the
    session time zone.
    """
    day_us = 86_400 * 1_000_000
    per_game = plays.groupBy("game_id").agg(
        F.min("game_date").alias("game_date"), F.min("ingested_at").alias("first_ingested_at")
    )
    first_us = F.unix_micros(F.col("first_ingested_at"))
    game_day = F.unix_date(F.col("game_date")).cast("long")
    return per_game.where(first_us > (game_day + lag_days) * day_us).select(
        "game_id", "game_date", "first_ingested_at",
        (F.floor(first_us / day_us) - game_day).cast("int").alias("lag_days"),
    )


LATE_GAME_ARRIVALS_SQL = """
SELECT game_id, game_date, first_ingested_at,
       CAST(CAST(first_ingested_at AS DATE) - game_date AS INTEGER) AS lag_days
FROM (SELECT game_id, min(game_date) AS game_date, min(ingested_at) AS first_ingested_at FROM plays GROUP BY game_id)
WHERE first_ingested_at > CAST(game_date AS TIMESTAMPTZ) + INTERVAL 7 DAY
"""


SNAPS_DEDUP_SKILL_2025_SQL = """
SELECT * FROM (SELECT DISTINCT ON (game_id, pfr_player_id) * FROM game_snaps)
WHERE season = 2025 AND position IN ('QB', 'RB', 'WR', 'TE')
"""
