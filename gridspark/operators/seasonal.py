"""Season and team summaries over the cleaned weekly feeds.

All summaries are grouped aggregations with map-side partial aggregation, so a
hot key (a neutral venue hosting many games, a team with many rows) is
combined on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.operators.landing import WEEKLY_KEY, latest_weekly_lines, snaps_dedup
from gridspark.operators.ranking import competition_rank_desc, is_valid_number
from gridspark.operators.routes import is_dropback
from gridspark.settings import SKILL_POSITIONS

# Accuracy of the quantile sketches: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _valid_points() -> F.Column:
    return F.when(is_valid_number(F.col("fantasy_points_ppr")), F.col("fantasy_points_ppr"))


def season_fantasy_totals(weekly: DataFrame) -> DataFrame:
    """Regular-season games, total and average PPR points per player and season (latest lines)."""
    latest = latest_weekly_lines(
        weekly.select(*WEEKLY_KEY, "ingested_at", "season_type", "fantasy_points_ppr"), cluster_by=["season", "player_id"]
    ).where(F.col("season_type") == "REG")
    pts = _valid_points()
    return latest.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(pts).alias("total_ppr"),
        F.try_divide(F.sum(pts), F.count(pts)).alias("avg_ppr"),
    )


SEASON_FANTASY_TOTALS_SQL = """
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY season, week, player_id ORDER BY ingested_at DESC) AS rn
    FROM weekly_player_stats WHERE player_id IS NOT NULL) WHERE rn = 1 AND season_type = 'REG')
SELECT season, player_id, count(*) AS games,
       sum(CASE WHEN isnan(fantasy_points_ppr) THEN NULL ELSE fantasy_points_ppr END) AS total_ppr,
       avg(CASE WHEN isnan(fantasy_points_ppr) THEN NULL ELSE fantasy_points_ppr END) AS avg_ppr
FROM l GROUP BY season, player_id
"""


def weekly_top_scorers(weekly: DataFrame, k: int = 12) -> DataFrame:
    """Top-k PPR scorers per season, week and skill position, ties at the cut included.

    `rank() <= k` plans as a window group limit that trims every map partition
    to its top k per group (ties kept) before the shuffle.
    """
    lines = weekly.select(*WEEKLY_KEY, "ingested_at", "position", "fantasy_points_ppr")
    latest = latest_weekly_lines(lines).where(F.col("position").isin(list(SKILL_POSITIONS)))
    scored = latest.where(is_valid_number(F.col("fantasy_points_ppr")))
    w = Window.partitionBy("season", "week", "position").orderBy(F.col("fantasy_points_ppr").desc())
    return (
        scored.select("season", "week", "position", "player_id", "fantasy_points_ppr",
                      F.rank().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
    )


WEEKLY_TOP_SCORERS_SQL = """
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY season, week, player_id ORDER BY ingested_at DESC) AS rn
    FROM weekly_player_stats WHERE player_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM (
  SELECT season, week, position, player_id, fantasy_points_ppr,
         CAST(rank() OVER (PARTITION BY season, week, position ORDER BY fantasy_points_ppr DESC) AS INTEGER) AS rank
  FROM l WHERE position IN ('QB', 'RB', 'WR', 'TE') AND fantasy_points_ppr IS NOT NULL AND NOT isnan(fantasy_points_ppr))
WHERE rank <= 12
"""


def target_share_season(weekly: DataFrame) -> DataFrame:
    """Each player's share of the team's regular-season targets, per season and team played for."""
    lines = weekly.select(*WEEKLY_KEY, "ingested_at", "season_type", "recent_team", "targets")
    latest = latest_weekly_lines(lines).where(F.col("season_type") == "REG")
    per_player = latest.groupBy("season", F.col("recent_team").alias("team"), "player_id").agg(
        F.coalesce(F.sum("targets"), F.lit(0)).cast("long").alias("targets")
    )
    team = Window.partitionBy("season", "team")
    return per_player.withColumn("team_targets", F.sum("targets").over(team)).withColumn(
        "target_share", F.try_divide(F.col("targets").cast("double"), F.col("team_targets").cast("double"))
    )


TARGET_SHARE_SEASON_SQL = """
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY season, week, player_id ORDER BY ingested_at DESC) AS rn
    FROM weekly_player_stats WHERE player_id IS NOT NULL) WHERE rn = 1 AND season_type = 'REG'),
p AS (SELECT season, recent_team AS team, player_id, CAST(coalesce(sum(targets), 0) AS BIGINT) AS targets
      FROM l GROUP BY season, recent_team, player_id)
SELECT season, team, player_id, targets, CAST(sum(targets) OVER (PARTITION BY season, team) AS BIGINT) AS team_targets,
       CASE WHEN sum(targets) OVER (PARTITION BY season, team) = 0 THEN NULL
            ELSE targets / sum(targets) OVER (PARTITION BY season, team) END AS target_share
FROM p
"""


def snap_share_season(snaps: DataFrame) -> DataFrame:
    """Games, mean offensive snap share and offensive snaps per skill player, team and season.

    The deduplication and the summary are both clustered by pfr_player_id, so
    one shuffle on the player id serves both.
    """
    skill = snaps.where(F.col("position").isin(list(SKILL_POSITIONS))).repartition("pfr_player_id")
    return snaps_dedup(skill).groupBy("season", "team", "pfr_player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("offense_pct").alias("avg_offense_pct"),
        F.sum("offense_snaps").cast("long").alias("offense_snaps"),
    )


SNAP_SHARE_SEASON_SQL = """
WITH s AS (SELECT DISTINCT ON (game_id, pfr_player_id) * FROM game_snaps)
SELECT season, team, pfr_player_id, count(*) AS games, avg(offense_pct) AS avg_offense_pct,
       CAST(sum(offense_snaps) AS BIGINT) AS offense_snaps
FROM s WHERE position IN ('QB', 'RB', 'WR', 'TE')
GROUP BY season, team, pfr_player_id
"""


def _is_scrimmage() -> F.Column:
    return F.col("play_type").isin("pass", "run")


def dropback_rate_by_team(plays: DataFrame) -> DataFrame:
    """Dropbacks as a share of scrimmage plays per team and season (deduplicated plays)."""
    used = plays.where(F.col("posteam").isNotNull()).select("game_id", "play_id", "season", "posteam", "play_type", "pass_attempt", "sack")
    unique = used.distinct()  # copies are alike in every column
    return (
        unique.groupBy("season", F.col("posteam").alias("team"))
        .agg(F.count_if(_is_scrimmage()).alias("scrimmage"), F.count_if(is_dropback()).alias("dropbacks"))
        .withColumn("dropback_rate", F.try_divide(F.col("dropbacks").cast("double"), F.col("scrimmage").cast("double")))
    )


DROPBACK_RATE_BY_TEAM_SQL = """
WITH p AS (SELECT DISTINCT ON (game_id, play_id) * FROM plays)
SELECT season, posteam AS team,
       count(*) FILTER (WHERE play_type IN ('pass', 'run')) AS scrimmage,
       count(*) FILTER (WHERE pass_attempt = 1 OR sack = 1) AS dropbacks,
       CASE WHEN count(*) FILTER (WHERE play_type IN ('pass', 'run')) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE pass_attempt = 1 OR sack = 1) / count(*) FILTER (WHERE play_type IN ('pass', 'run')) END
         AS dropback_rate
FROM p WHERE posteam IS NOT NULL GROUP BY season, posteam
"""


def venue_dropback_rate(plays: DataFrame) -> DataFrame:
    """Dropbacks as a share of scrimmage plays per stadium and season (every landed row counts)."""
    return (
        plays.groupBy("stadium_id", "season")
        .agg(F.count_if(_is_scrimmage()).alias("plays_n"), F.count_if(is_dropback()).alias("dropbacks"))
        .withColumn("dropback_rate", F.try_divide(F.col("dropbacks").cast("double"), F.col("plays_n").cast("double")))
    )


VENUE_DROPBACK_RATE_SQL = """
SELECT stadium_id, season,
       count(*) FILTER (WHERE play_type IN ('pass', 'run')) AS plays_n,
       count(*) FILTER (WHERE pass_attempt = 1 OR sack = 1) AS dropbacks,
       CASE WHEN count(*) FILTER (WHERE play_type IN ('pass', 'run')) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE pass_attempt = 1 OR sack = 1) / count(*) FILTER (WHERE play_type IN ('pass', 'run')) END
         AS dropback_rate
FROM plays GROUP BY stadium_id, season
"""


def tracking_receiving_reconcile(receiving: DataFrame) -> DataFrame:
    """Season-total (week 0) targets of the receiving feed against the sum of its weekly rows."""
    rows = receiving.where(
        F.col("player_gsis_id").isNotNull() & (F.col("season_type") == "REG") & (F.col("week") >= 0)
    )
    season_targets = F.sum(F.when(F.col("week") == 0, F.col("targets"))).cast("long")
    weekly_targets = F.coalesce(F.sum(F.when(F.col("week") > 0, F.col("targets"))), F.lit(0)).cast("long")
    return (
        rows.groupBy("season", "player_gsis_id", "team_abbr")
        .agg(season_targets.alias("season_targets"), weekly_targets.alias("weekly_targets"))
        .withColumn("gap", F.col("season_targets") - F.col("weekly_targets"))
    )


TRACKING_RECEIVING_RECONCILE_SQL = """
SELECT season, player_gsis_id, team_abbr,
       CAST(sum(targets) FILTER (WHERE week = 0) AS BIGINT) AS season_targets,
       CAST(coalesce(sum(targets) FILTER (WHERE week > 0), 0) AS BIGINT) AS weekly_targets,
       CAST(sum(targets) FILTER (WHERE week = 0) - coalesce(sum(targets) FILTER (WHERE week > 0), 0) AS BIGINT) AS gap
FROM tracking_receiving
WHERE player_gsis_id IS NOT NULL AND season_type = 'REG' AND week >= 0
GROUP BY season, player_gsis_id, team_abbr
"""


def opportunity_over_expected_season(opportunity: DataFrame) -> DataFrame:
    """Fantasy points against the upstream model's expectation per skill player and season."""
    return (
        opportunity.where(F.col("position").isin(list(SKILL_POSITIONS)))
        .groupBy("season", "player_id")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("total_fantasy_points").alias("points"),
            F.sum("total_fantasy_points_exp").alias("expected"),
        )
        .withColumn("over_expected", F.col("points") - F.col("expected"))
    )


OPPORTUNITY_OVER_EXPECTED_SEASON_SQL = """
SELECT season, player_id, count(*) AS games, sum(total_fantasy_points) AS points,
       sum(total_fantasy_points_exp) AS expected,
       sum(total_fantasy_points) - sum(total_fantasy_points_exp) AS over_expected
FROM opportunity_weekly WHERE position IN ('QB', 'RB', 'WR', 'TE') GROUP BY season, player_id
"""


def approx_distinct_players_per_team(snaps: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct players with snaps per team and season."""
    return snaps.groupBy("season", "team").agg(
        F.approx_count_distinct("pfr_player_id", rsd=rsd).alias("players_est")
    )


def approx_route_quantiles(route_rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of yards per route per season and position."""
    q = F.percentile_approx("yprr_est", [0.5, 0.9], accuracy)
    return (
        route_rows.where(F.col("yprr_est").isNotNull())
        .groupBy("season", "position")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("season", "position", "rows", F.col("q")[0].alias("yprr_p50"), F.col("q")[1].alias("yprr_p90"))
    )


def approx_weekly_points_quantiles(weekly: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of weekly PPR points per season and position over all landed lines."""
    q = F.percentile_approx("fantasy_points_ppr", [0.25, 0.5, 0.75], accuracy)
    return (
        weekly.where(is_valid_number(F.col("fantasy_points_ppr")))
        .groupBy("season", "position")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("season", "position", "rows",
                F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def route_efficiency_position_percentile(route_rows: DataFrame) -> DataFrame:
    """Each route row's competition rank and percentile of yards per route within season and position."""
    ranked = competition_rank_desc(route_rows, ["season", "position"], "yprr_est", "yprr_rank", "__n")
    n = F.col("__n")
    pct = F.when(F.col("yprr_rank").isNull(), F.lit(None).cast("double")).when(n == 1, F.lit(1.0)).otherwise(
        (n - F.col("yprr_rank")).cast("double") / (n - 1).cast("double")
    )
    return ranked.select(*route_rows.columns, "yprr_rank", pct.alias("yprr_pct"))
