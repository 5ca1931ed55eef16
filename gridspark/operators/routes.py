"""Route efficiency: yards and targets per estimated route run.

Routes run are not in the free feeds, so they are estimated per game as the
player's offensive snap share times the team's dropbacks, and summed to the
season. The estimate overstates routes for blocking-heavy tight ends and backs
(they are on the field without running a route), so the ratios are a proxy
for relative comparison within a position, not charted routes.

Plan shape: plays are reduced to one row per team-game before any join
(map-side partial counts), snaps join those counts on (season, week, team),
the small registry crosswalk joins on the reference-site id, and the season
roll-up and the production join each shuffle once on their keys. Nothing is
collected; the crosswalk is broadcast only when Spark's size estimate puts it
under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.rounding import safe_ratio
from gridspark.settings import MIN_ROUTES, ROUTE_POSITIONS, ROUTE_SEASONS
from gridspark.sources.landed import in_seasons

ROUTE_KEY = ["season", "gsis_id", "player", "position", "team"]
ROUTE_COLUMNS = ROUTE_KEY + [
    "games", "routes_est", "targets", "receiving_yards", "yprr_est", "target_rate_est",
]


def is_dropback() -> F.Column:
    """A play is a dropback when it is a pass attempt or a sack (a null flag is not 1)."""
    return F.coalesce((F.col("pass_attempt") == 1) | (F.col("sack") == 1), F.lit(False))


def team_dropbacks(plays: DataFrame, seasons: Iterable[int] | None = ROUTE_SEASONS) -> DataFrame:
    """Dropbacks per season, week, game and possession team (every landed row counts)."""
    return (
        in_seasons(plays, seasons)
        .where(is_dropback())
        .groupBy("season", "week", "game_id", F.col("posteam").alias("team"))
        .agg(F.count(F.lit(1)).alias("team_dropbacks"))
    )


TEAM_DROPBACKS_SQL = """
SELECT season, week, game_id, posteam AS team, count(*) AS team_dropbacks
FROM plays
WHERE season BETWEEN 2012 AND 2025 AND (pass_attempt = 1 OR sack = 1)
GROUP BY season, week, game_id, posteam
"""


def pfr_gsis_crosswalk(registry: DataFrame) -> DataFrame:
    """One canonical gsis_id per pfr_id: the lowest gsis_id among registry rows carrying both.

    `min(struct(gsis_id, display_name))` keeps the name of that same row and
    aggregates partially on the map side, so a pfr_id repeated on many rows
    costs one shuffled row per partition.
    """
    best = (
        registry.where(F.col("gsis_id").isNotNull() & F.col("pfr_id").isNotNull())
        .groupBy("pfr_id")
        .agg(F.min(F.struct("gsis_id", "display_name")).alias("best"))
    )
    return best.select("pfr_id", F.col("best.gsis_id").alias("gsis_id"), F.col("best.display_name").alias("display_name"))


PFR_GSIS_CROSSWALK_SQL = """
SELECT pfr_id, min(gsis_id) AS gsis_id, arg_min(display_name, gsis_id) AS display_name
FROM player_registry
WHERE gsis_id IS NOT NULL AND pfr_id IS NOT NULL
GROUP BY pfr_id
"""


def _crosswalk_ids(registry: DataFrame) -> DataFrame:
    """The crosswalk's two id columns only (the route estimate does not need the name)."""
    return (
        registry.where(F.col("gsis_id").isNotNull() & F.col("pfr_id").isNotNull())
        .groupBy(F.col("pfr_id").alias("pfr_player_id"))
        .agg(F.min("gsis_id").alias("gsis_id"))
    )


def _skill_route_snaps(snaps: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    return in_seasons(snaps, seasons).where(F.col("position").isin(list(ROUTE_POSITIONS)))


def estimated_routes(
    snaps: DataFrame,
    plays: DataFrame,
    registry: DataFrame,
    seasons: Iterable[int] | None = ROUTE_SEASONS,
) -> DataFrame:
    """Estimated routes run and games per season, gsis_id, player, position and team.

    Each snap row pairs with every dropback group of its season, week and team
    (the game id is not part of the match; the snap row's is kept) and adds
    offense_pct x team_dropbacks. Shares carry two decimals, so the products are
    summed as decimals, exactly and independent of summation order, then
    rounded half to even to a whole number (0 when every share is null).
    """
    drops = team_dropbacks(plays, seasons).drop("game_id")
    crosswalk = _crosswalk_ids(registry)
    pairs = (
        _skill_route_snaps(snaps, seasons)
        .select("season", "week", "team", "game_id", "pfr_player_id", "player", "position", "offense_pct")
        .join(drops, ["season", "week", "team"], "inner")
        .join(crosswalk, "pfr_player_id", "inner")
    )
    exact_routes = F.col("offense_pct").cast("decimal(12,4)") * F.col("team_dropbacks").cast("decimal(20,0)")
    return (
        pairs.groupBy(*ROUTE_KEY)
        .agg(
            F.sum(exact_routes).alias("routes_exact"),
            F.count_distinct("game_id").alias("games"),
        )
        .select(
            *ROUTE_KEY,
            F.coalesce(F.bround(F.col("routes_exact"), 0), F.lit(0)).cast("double").alias("routes_est"),
            "games",
        )
    )


ESTIMATED_ROUTES_SQL = """
WITH drops AS (
  SELECT season, week, posteam AS team, count(*) AS team_dropbacks
  FROM plays
  WHERE season BETWEEN 2012 AND 2025 AND (pass_attempt = 1 OR sack = 1)
  GROUP BY season, week, game_id, posteam
), xwalk AS (
  SELECT pfr_id, min(gsis_id) AS gsis_id
  FROM player_registry WHERE gsis_id IS NOT NULL AND pfr_id IS NOT NULL GROUP BY pfr_id
)
SELECT s.season, x.gsis_id, s.player, s.position, s.team,
       CAST(coalesce(round_even(sum(CAST(s.offense_pct AS DECIMAL(12,4)) * d.team_dropbacks), 0), 0) AS DOUBLE) AS routes_est,
       count(DISTINCT s.game_id) AS games
FROM game_snaps s
JOIN drops d ON s.season = d.season AND s.week = d.week AND s.team = d.team
JOIN xwalk x ON s.pfr_player_id = x.pfr_id
WHERE s.season BETWEEN 2012 AND 2025 AND s.position IN ('WR', 'TE', 'RB')
GROUP BY s.season, x.gsis_id, s.player, s.position, s.team
"""


def receiving_production(weekly: DataFrame, seasons: Iterable[int] | None = ROUTE_SEASONS) -> DataFrame:
    """Season targets and receiving yards per player id over every weekly row (0 when all null)."""
    return (
        in_seasons(weekly, seasons)
        .groupBy("season", F.col("player_id").alias("gsis_id"))
        .agg(
            F.coalesce(F.sum("targets"), F.lit(0)).cast("long").alias("targets"),
            F.coalesce(F.sum("receiving_yards"), F.lit(0)).cast("long").alias("receiving_yards"),
        )
    )


RECEIVING_PRODUCTION_SQL = """
SELECT season, player_id AS gsis_id,
       CAST(coalesce(sum(targets), 0) AS BIGINT) AS targets,
       CAST(coalesce(sum(receiving_yards), 0) AS BIGINT) AS receiving_yards
FROM weekly_player_stats
WHERE season BETWEEN 2012 AND 2025
GROUP BY season, player_id
"""


def route_efficiency(
    snaps: DataFrame,
    plays: DataFrame,
    registry: DataFrame,
    weekly: DataFrame,
    seasons: Iterable[int] | None = ROUTE_SEASONS,
    min_routes: int = MIN_ROUTES,
) -> DataFrame:
    """Yards and targets per estimated route per season, player, position and team.

    Production is per season while routes are per team, so a traded player's
    whole-season production is divided by each team's routes on that team's
    row. Ratios are rounded half to even to 3 decimals and are null when
    routes_est is 0 (possible only with min_routes <= 0).
    """
    routes = estimated_routes(snaps, plays, registry, seasons)
    production = receiving_production(weekly, seasons)
    return (
        routes.join(production, ["season", "gsis_id"], "inner")
        .where(F.col("routes_est") >= min_routes)
        .select(
            *ROUTE_KEY,
            "games",
            "routes_est",
            "targets",
            "receiving_yards",
            safe_ratio(F.col("receiving_yards"), F.col("routes_est"), 3).alias("yprr_est"),
            safe_ratio(F.col("targets"), F.col("routes_est"), 3).alias("target_rate_est"),
        )
    )


def _route_efficiency_sql(min_routes: int) -> str:
    return f"""
WITH routes AS ({ESTIMATED_ROUTES_SQL}), prod AS ({RECEIVING_PRODUCTION_SQL})
SELECT r.season, r.gsis_id, r.player, r.position, r.team, r.games, r.routes_est, p.targets, p.receiving_yards,
       CASE WHEN r.routes_est = 0 THEN NULL ELSE round_even(p.receiving_yards / r.routes_est, 3) END AS yprr_est,
       CASE WHEN r.routes_est = 0 THEN NULL ELSE round_even(p.targets / r.routes_est, 3) END AS target_rate_est
FROM routes r JOIN prod p ON r.season = p.season AND r.gsis_id = p.gsis_id
WHERE r.routes_est >= {min_routes}
"""


ROUTE_EFFICIENCY_SQL = _route_efficiency_sql(MIN_ROUTES)


#: `route_efficiency` from stored totals: dropbacks per team-game, snap shares per player-game, production per player-season.
ROUTES_FROM_TOTALS_SQL = """
WITH drops AS (
  SELECT season, week, team, sum(team_dropbacks) AS dropbacks FROM {dropbacks} GROUP BY season, week, team
), played AS (
  SELECT s.season, x.gsis_id, s.player, s.position, s.team, count(DISTINCT s.game_id) AS games,
         CAST(coalesce(bround(sum(s.snap_share * CAST(d.dropbacks AS DECIMAL(18, 0))), 0), 0) AS DOUBLE) AS routes_est
  FROM {shares} s
  JOIN drops d ON s.season = d.season AND s.week = d.week AND s.team = d.team
  JOIN {crosswalk} x ON s.pfr_player_id = x.pfr_id
  GROUP BY s.season, x.gsis_id, s.player, s.position, s.team
)
SELECT r.season, r.gsis_id, r.player, r.position, r.team, r.games, r.routes_est, p.targets, p.receiving_yards,
       bround(try_divide(CAST(p.receiving_yards AS DOUBLE), r.routes_est), 3) AS yprr_est,
       bround(try_divide(CAST(p.targets AS DOUBLE), r.routes_est), 3) AS target_rate_est
FROM played r JOIN {production} p ON r.season = p.season AND r.gsis_id = p.gsis_id
WHERE r.routes_est >= {min_routes}
"""


def traded_player_route_rows(route_rows: DataFrame) -> DataFrame:
    """Route rows of players listed under two or more teams in one season."""
    # A player's season is a handful of rows, so a window over it reads the route rows once.
    season = Window.partitionBy("season", "gsis_id")
    marked = route_rows.select("*", (F.min("team").over(season) < F.max("team").over(season)).alias("__traded"))
    return marked.where("__traded").drop("__traded")


def season_summary(route_rows: DataFrame) -> DataFrame:
    """Per season and position: players, their routes, and their production counted once per player.

    Route rows repeat a player's whole-season targets and yards for each team
    and spelling of the name, so rows are brought to one per player first.
    """
    players = route_rows.groupBy("season", "position", "gsis_id").agg(
        F.sum("routes_est").alias("routes_est"), F.max("targets").alias("targets"), F.max("receiving_yards").alias("receiving_yards")
    )
    return players.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("players"), F.sum("routes_est").cast("double").alias("routes_est"),
        F.sum("targets").cast("long").alias("targets"), F.sum("receiving_yards").cast("long").alias("receiving_yards"),
    )


TRADED_PLAYER_ROUTE_ROWS_SQL = f"""
WITH r AS ({_route_efficiency_sql(0)})
SELECT * FROM r
WHERE (season, gsis_id) IN (SELECT season, gsis_id FROM r GROUP BY season, gsis_id HAVING count(DISTINCT team) >= 2)
"""


def unmatched_snap_players(
    snaps: DataFrame, registry: DataFrame, seasons: Iterable[int] | None = ROUTE_SEASONS
) -> DataFrame:
    """Skill snap rows dropped by the route estimate because their pfr id has no crosswalk entry."""
    crosswalk = _crosswalk_ids(registry).select("pfr_player_id")
    return (
        _skill_route_snaps(snaps, seasons)
        .join(crosswalk, "pfr_player_id", "left_anti")
        .groupBy("season", "pfr_player_id", "player", "team")
        .agg(F.count(F.lit(1)).alias("snap_rows"))
    )


UNMATCHED_SNAP_PLAYERS_SQL = """
SELECT season, pfr_player_id, player, team, count(*) AS snap_rows
FROM game_snaps
WHERE season BETWEEN 2012 AND 2025 AND position IN ('WR', 'TE', 'RB')
  AND pfr_player_id NOT IN (SELECT pfr_id FROM player_registry WHERE gsis_id IS NOT NULL AND pfr_id IS NOT NULL)
GROUP BY season, pfr_player_id, player, team
"""


def play_production_reconcile(plays: DataFrame, production: DataFrame, seasons: Iterable[int] | None = ROUTE_SEASONS) -> DataFrame:
    """Season targets and yards per receiver by `production` (see `receiving_production`) against the play-by-play.

    Repeated plays count once, repeated stat lines as often as they landed, so
    a positive gap shows production inflated by repeats. A side without the
    player shows 0; production without a player id stays out.
    """
    targeted = (
        in_seasons(plays, seasons).where(F.col("receiver_player_id").isNotNull())
        # Copies agree in every column, so the few that are read tell them as well as whole rows.
        .select("game_id", "play_id", "season", F.col("receiver_player_id").alias("player_id"), "complete_pass", "yards_gained").distinct()
    )
    by_play = targeted.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("play_targets"), F.sum(F.when(F.col("complete_pass") == 1, F.col("yards_gained"))).alias("play_yards")
    )
    by_week = production.where(F.col("gsis_id").isNotNull()).select(
        "season", F.col("gsis_id").alias("player_id"), F.col("targets").alias("weekly_targets"), F.col("receiving_yards").alias("weekly_yards")
    )
    both = by_play.join(by_week, ["season", "player_id"], "full").na.fill(0, ["play_targets", "play_yards", "weekly_targets", "weekly_yards"])
    return both.select(
        "season", "player_id",
        "play_targets", "weekly_targets", (F.col("weekly_targets") - F.col("play_targets")).alias("target_gap"),
        "play_yards", "weekly_yards", (F.col("weekly_yards") - F.col("play_yards")).alias("yard_gap"),
    )


PLAY_PRODUCTION_RECONCILE_SQL = f"""
WITH p AS (
  SELECT season, receiver_player_id AS player_id, count(*) AS n,
         coalesce(sum(yards_gained) FILTER (WHERE complete_pass = 1), 0) AS yards
  FROM (SELECT DISTINCT ON (game_id, play_id) * FROM plays)
  WHERE receiver_player_id IS NOT NULL AND season BETWEEN 2012 AND 2025 GROUP BY ALL
), w AS (SELECT * FROM ({RECEIVING_PRODUCTION_SQL}) WHERE gsis_id IS NOT NULL)
SELECT coalesce(p.season, w.season) AS season, coalesce(player_id, gsis_id) AS player_id,
       coalesce(n, 0) AS play_targets, coalesce(targets, 0) AS weekly_targets, coalesce(targets, 0) - coalesce(n, 0) AS target_gap,
       coalesce(yards, 0) AS play_yards, coalesce(receiving_yards, 0) AS weekly_yards,
       coalesce(receiving_yards, 0) - coalesce(yards, 0) AS yard_gap
FROM p FULL JOIN w ON p.season = w.season AND player_id = gsis_id
"""
