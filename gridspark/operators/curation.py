"""Curated weekly tables of skill-position players.

Each curated table is a filtered scan of a landed feed (season and position
filters reach the Parquet reader), except that players are enriched with the
cross-platform id map and weekly stat lines get a within-week positional rank.
Source columns pass through unchanged. `season` is one season, several, or None for all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.operators.ranking import competition_rank_desc
from gridspark.settings import SKILL_POSITIONS
from gridspark.sources.landed import in_seasons


def skill_only(df: DataFrame, position_col: str = "position", positions=SKILL_POSITIONS) -> DataFrame:
    """Rows whose position is one of `positions` (exact, case-sensitive; null never passes)."""
    return df.where(F.col(position_col).isin(list(positions)))


def enrich_with_ids(left: DataFrame, id_map: DataFrame, left_key: str = "gsis_id", null_safe: bool = False) -> DataFrame:
    """Left join every id-map row whose gsis_id equals the left key.

    Columns the left side already has keep the left value (even when null); the
    id map contributes only the columns the left side lacks. Duplicate gsis_id
    rows in the map fan out; a null key never matches unless `null_safe`.
    """
    extra = [c for c in id_map.columns if c not in left.columns and c != "gsis_id"]
    right = id_map.select(F.col("gsis_id").alias("__id_key"), *extra)
    if null_safe:
        cond = left[left_key].eqNullSafe(right["__id_key"])
    else:
        cond = left[left_key] == right["__id_key"]
    return left.join(right, cond, "left").select(*left.columns, *extra)


def curate_players(registry: DataFrame, id_map: DataFrame, null_safe: bool = False) -> DataFrame:
    """Skill-position registry players with every matching cross-platform id record."""
    return enrich_with_ids(skill_only(registry), id_map, "gsis_id", null_safe)


CURATE_PLAYERS_SQL = """
SELECT r.*, p.mfl_id, p.sleeper_id, p.espn_id, p.yahoo_id, p.name, p.merge_name, p.team, p.birthdate, p.db_season
FROM player_registry r LEFT JOIN platform_ids p ON r.gsis_id = p.gsis_id
WHERE r.position IN ('QB', 'RB', 'WR', 'TE')
"""


def curate_weekly_stats(weekly: DataFrame, season: int | Iterable[int] | None) -> DataFrame:
    """Skill-position weekly lines of a season with `weekly_positional_rank`.

    The rank is the competition rank (1, 1, 3) of fantasy_points_ppr,
    descending, among lines of the same season, week and position; lines with
    null or NaN points get no rank and do not count for others.
    """
    lines = skill_only(in_seasons(weekly, season))
    return competition_rank_desc(
        lines, ["season", "week", "position"], "fantasy_points_ppr", "weekly_positional_rank"
    ).select(*lines.columns, "weekly_positional_rank")


CURATE_WEEKLY_STATS_SQL = """
WITH w AS (SELECT * FROM weekly_player_stats WHERE season = 2025 AND position IN ('QB', 'RB', 'WR', 'TE'))
SELECT w.*, CASE WHEN fantasy_points_ppr IS NULL OR isnan(fantasy_points_ppr) THEN NULL ELSE
  CAST((SELECT count(*) FROM w w2 WHERE w2.season = w.season AND w2.week = w.week AND w2.position = w.position
         AND NOT isnan(w2.fantasy_points_ppr) AND w2.fantasy_points_ppr > w.fantasy_points_ppr) + 1 AS INTEGER) END
  AS weekly_positional_rank
FROM w
"""


def curate_snap_counts(snaps: DataFrame, season: int | Iterable[int] | None) -> DataFrame:
    """Skill-position snap rows of a season, unchanged."""
    return skill_only(in_seasons(snaps, season))


CURATE_SNAP_COUNTS_SQL = """
SELECT * FROM game_snaps WHERE season = 2025 AND position IN ('QB', 'RB', 'WR', 'TE')
"""


def curate_tracking_stats(passing: DataFrame, receiving: DataFrame, rushing: DataFrame, season: int | Iterable[int] | None) -> DataFrame:
    """The three tracking feeds of a season stacked by column name, skill positions only.

    A column a feed lacks is null on its rows; rows are neither deduplicated nor
    tagged with their feed. Filters run on each feed before the union, so each
    scan is pruned on its own.
    """
    feeds = [skill_only(in_seasons(f, season), "player_position") for f in (passing, receiving, rushing)]
    stacked = feeds[0]
    for feed in feeds[1:]:
        stacked = stacked.unionByName(feed, allowMissingColumns=True)
    return stacked


CURATE_TRACKING_STATS_SQL = """
SELECT * FROM (
  SELECT * FROM tracking_passing UNION ALL BY NAME SELECT * FROM tracking_receiving
  UNION ALL BY NAME SELECT * FROM tracking_rushing)
WHERE season = 2025 AND player_position IN ('QB', 'RB', 'WR', 'TE')
"""


def curate_opportunity(opportunity: DataFrame, season: int | Iterable[int] | None) -> DataFrame:
    """Skill-position rows of the upstream expected-points model output for a season."""
    return skill_only(in_seasons(opportunity, season))


CURATE_OPPORTUNITY_SQL = """
SELECT * FROM opportunity_weekly WHERE season = 2025 AND position IN ('QB', 'RB', 'WR', 'TE')
"""


def weekly_stats_with_platform_ids(curated_weekly: DataFrame, id_map: DataFrame) -> DataFrame:
    """Curated weekly lines with the sleeper, espn and yahoo ids of every matching id record."""
    ids = id_map.select("gsis_id", "sleeper_id", "espn_id", "yahoo_id")
    return enrich_with_ids(curated_weekly, ids, "player_id")


WEEKLY_STATS_WITH_PLATFORM_IDS_SQL = f"""
WITH c AS ({CURATE_WEEKLY_STATS_SQL})
SELECT c.*, p.sleeper_id, p.espn_id, p.yahoo_id FROM c LEFT JOIN platform_ids p ON c.player_id = p.gsis_id
"""
