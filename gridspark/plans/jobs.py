"""Jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed Parquet tables
(`<folder>/<table>.parquet`), wires the scans to an operator with the
pipeline's default parameters and returns the result. Most are lazy; jobs that
resolve ids, rank or cluster run their first steps when they are called.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import curation, identity, landing, matchups, routes, seasonal, valuation
from gridspark.session import Staging
from gridspark.settings import CURRENT_SEASON, DEFAULT_SETTINGS, MIN_ROUTES, PROJECTION_SEASON, ROUTE_SEASONS
from gridspark.sources import projections
from gridspark.sources.landed import in_seasons, load, load_id_map, table_path


def team_dropbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropbacks per team and game over the route seasons."""
    return routes.team_dropbacks(load(spark, base_dir, "plays"), ROUTE_SEASONS)


def pfr_gsis_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One canonical gsis_id per reference-site id."""
    return routes.pfr_gsis_crosswalk(load(spark, base_dir, "player_registry"))


def estimated_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes run and games per player, team and season, before production and threshold."""
    return routes.estimated_routes(
        load(spark, base_dir, "game_snaps"), load(spark, base_dir, "plays"),
        load(spark, base_dir, "player_registry"), ROUTE_SEASONS,
    )


def receiving_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season targets and receiving yards per player id."""
    return routes.receiving_production(load(spark, base_dir, "weekly_player_stats"), ROUTE_SEASONS)


def route_efficiency(spark: SparkSession, base_dir: str, min_routes: int = MIN_ROUTES) -> DataFrame:
    """Yards and targets per estimated route per player, team and season."""
    return routes.route_efficiency(
        load(spark, base_dir, "game_snaps"), load(spark, base_dir, "plays"),
        load(spark, base_dir, "player_registry"), load(spark, base_dir, "weekly_player_stats"),
        ROUTE_SEASONS, min_routes,
    )


def traded_player_route_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route rows (no threshold) of players who played for two or more teams in a season."""
    return routes.traded_player_route_rows(route_efficiency(spark, base_dir, min_routes=0))


def unmatched_snap_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill snap rows without a crosswalk entry, per season, player and team."""
    return routes.unmatched_snap_players(
        load(spark, base_dir, "game_snaps"), load(spark, base_dir, "player_registry"), ROUTE_SEASONS
    )


def play_production_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season targets and yards by the stat lines against the play-by-play."""
    return routes.play_production_reconcile(load(spark, base_dir, "plays"), receiving_production(spark, base_dir), ROUTE_SEASONS)


# ------------------------------------------------------------------ curation

def curate_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill players from the registry with every matching cross-platform id record."""
    id_map = load_id_map(spark, table_path(base_dir, "platform_ids"), f"{base_dir.rstrip('/')}/platform_ids.csv")
    return curation.curate_players(load(spark, base_dir, "player_registry"), id_map)


def curate_weekly_stats(spark: SparkSession, base_dir: str, season: int | Iterable[int] = CURRENT_SEASON) -> DataFrame:
    """Skill-position weekly lines of a season with a within-week positional rank."""
    return curation.curate_weekly_stats(load(spark, base_dir, "weekly_player_stats"), season)


def curate_snap_counts(spark: SparkSession, base_dir: str, season: int | Iterable[int] = CURRENT_SEASON) -> DataFrame:
    """Skill-position snap counts of a season."""
    return curation.curate_snap_counts(load(spark, base_dir, "game_snaps"), season)


def curate_tracking_stats(spark: SparkSession, base_dir: str, season: int | Iterable[int] = CURRENT_SEASON) -> DataFrame:
    """The three tracking feeds of a season stacked, skill players only."""
    return curation.curate_tracking_stats(
        load(spark, base_dir, "tracking_passing"), load(spark, base_dir, "tracking_receiving"),
        load(spark, base_dir, "tracking_rushing"), season,
    )


def curate_opportunity(spark: SparkSession, base_dir: str, season: int | Iterable[int] = CURRENT_SEASON) -> DataFrame:
    """Skill-position rows of the expected-points model output for a season."""
    return curation.curate_opportunity(load(spark, base_dir, "opportunity_weekly"), season)


def weekly_stats_with_platform_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated weekly lines of the current season keyed with platform ids."""
    return curation.weekly_stats_with_platform_ids(
        curate_weekly_stats(spark, base_dir), load(spark, base_dir, "platform_ids")
    )


# ------------------------------------------------------------------ landed-feed cleanup

def plays_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play-by-play with re-landed copies removed."""
    return landing.plays_dedup(load(spark, base_dir, "plays"))


def weekly_stats_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest landed version of each player-week stat line."""
    return landing.latest_weekly_lines(load(spark, base_dir, "weekly_player_stats"))


def weekly_points_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly rows unusable for keying or ranking, with the reason."""
    return landing.weekly_quarantine(load(spark, base_dir, "weekly_player_stats"))


def late_game_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games whose play-by-play landed more than a week after the game date."""
    return landing.late_game_arrivals(load(spark, base_dir, "plays"))


# ------------------------------------------------------------------ season summaries

def season_fantasy_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.season_fantasy_totals(load(spark, base_dir, "weekly_player_stats"))


def weekly_top_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.weekly_top_scorers(load(spark, base_dir, "weekly_player_stats"))


def target_share_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.target_share_season(load(spark, base_dir, "weekly_player_stats"))


def snap_share_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.snap_share_season(load(spark, base_dir, "game_snaps"))


def dropback_rate_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.dropback_rate_by_team(load(spark, base_dir, "plays"))


def venue_dropback_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.venue_dropback_rate(load(spark, base_dir, "plays"))


def tracking_receiving_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.tracking_receiving_reconcile(load(spark, base_dir, "tracking_receiving"))


def opportunity_over_expected_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.opportunity_over_expected_season(load(spark, base_dir, "opportunity_weekly"))


def approx_distinct_players_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.approx_distinct_players_per_team(load(spark, base_dir, "game_snaps"))


def approx_route_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.approx_route_quantiles(route_efficiency(spark, base_dir))


def approx_weekly_points_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.approx_weekly_points_quantiles(load(spark, base_dir, "weekly_player_stats"))


def route_efficiency_position_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal.route_efficiency_position_percentile(Staging(spark).write(route_efficiency(spark, base_dir)))


def route_efficiency_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players, routes and whole-season production behind the route table, per season and position."""
    return routes.season_summary(route_efficiency(spark, base_dir))


# ------------------------------------------------------------------ identity

def name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.name_keys(load(spark, base_dir, "player_registry"))


def name_match_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.name_match_lookup(load(spark, base_dir, "player_registry"))


def registry_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.registry_name_collisions(load(spark, base_dir, "player_registry"))


def duplicate_pfr_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.duplicate_pfr_ids(load(spark, base_dir, "player_registry"))


def platform_id_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.platform_id_fanout(load(spark, base_dir, "platform_ids"))


def player_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.player_identity_clusters(
        load(spark, base_dir, "player_registry"), load(spark, base_dir, "platform_ids"),
        load(spark, base_dir, "fantasy_directory"),
    )


# ------------------------------------------------------------------ valuation

def ingest_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stat map per player and season from the landed projection documents."""
    return projections.ingest_projections(load(spark, base_dir, "season_projections"))


def projection_document_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed projection documents that are not JSON objects, one row per player and season."""
    landed = load(spark, base_dir, "season_projections")
    return projections.projection_quarantine(landed.dropDuplicates(projections.PROJECTION_KEY)).drop("reason")


def projection_table(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    return valuation.projection_table(
        ingest_projections(spark, base_dir), load(spark, base_dir, "fantasy_directory"), season
    )


def _resolved(spark: SparkSession, base_dir: str, season: int, with_branch: bool = False) -> DataFrame:
    """Projected players with resolved ids. Several actions read them, so they are written once per call."""
    return Staging(spark).write(identity.resolve_ids(
        projection_table(spark, base_dir, season), load(spark, base_dir, "player_registry"),
        DEFAULT_SETTINGS.overrides, with_branch=with_branch,
    ))


def resolved_projection_ids(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    return _resolved(spark, base_dir, season)


def projection_table_2025(spark: SparkSession, base_dir: str) -> DataFrame:
    """The projection table behind the accuracy check, with each player's resolved id and how it was found."""
    table = projection_table(spark, base_dir, CURRENT_SEASON)
    resolved = _resolved(spark, base_dir, CURRENT_SEASON, with_branch=True)
    return table.join(resolved.select("sleeper_id", F.col("gsis_id").alias("resolved_id"), F.col("id_branch").alias("branch")), "sleeper_id")


def id_resolution_breakdown(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    return identity.id_resolution_breakdown(_resolved(spark, base_dir, season, with_branch=True))


def resolved_id_audit(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    """Resolved ids of projected players against the cross-platform id map."""
    return identity.resolved_id_audit(_resolved(spark, base_dir, season, with_branch=True), load(spark, base_dir, "platform_ids"))


def near_name_candidates(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    """Registry players named nearly like a projected player without a real id."""
    return identity.near_name_candidates(_resolved(spark, base_dir, season, with_branch=True), load(spark, base_dir, "player_registry"))


def replacement_levels(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    return valuation.replacement_levels(valuation.with_dyn_val(_resolved(spark, base_dir, season)))


def _ranked(spark: SparkSession, base_dir: str, season: int) -> DataFrame:
    return valuation.value_over_replacement(_resolved(spark, base_dir, season))


def value_over_replacement(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    return _ranked(spark, base_dir, season).drop("pos_rank")


def _priced(spark: SparkSession, base_dir: str, season: int) -> DataFrame:
    return valuation.auction_pricing(_ranked(spark, base_dir, season))


def auction_pricing(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    return valuation.auction_pricing_view(_priced(spark, base_dir, season))


def auction_values(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON, run_instant=None) -> DataFrame:
    return valuation.auction_values(_priced(spark, base_dir, season), season, run_instant)


def auction_tier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return valuation.auction_tier_summary(auction_values(spark, base_dir))


def position_budget_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return valuation.position_budget_share(_priced(spark, base_dir, PROJECTION_SEASON))


def age_adjustment_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return valuation.age_adjustment_impact(valuation.with_dyn_val(_resolved(spark, base_dir, PROJECTION_SEASON)))


def unmatched_projections(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    return valuation.unmatched_projections(
        ingest_projections(spark, base_dir), load(spark, base_dir, "fantasy_directory"), season
    )


def projection_accuracy(spark: SparkSession, base_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    return valuation.projection_accuracy(
        _resolved(spark, base_dir, season), load(spark, base_dir, "weekly_player_stats"), season
    )


def draft_board(spark: SparkSession, base_dir: str, season: int = PROJECTION_SEASON) -> DataFrame:
    """The auction board of a season with the figures of the season before."""
    before = [season - 1]
    return valuation.draft_board(
        Staging(spark).write(auction_values(spark, base_dir, season)),
        in_seasons(load(spark, base_dir, "opportunity_weekly"), before),
        routes.receiving_production(load(spark, base_dir, "weekly_player_stats"), before),
        routes.estimated_routes(
            load(spark, base_dir, "game_snaps"), load(spark, base_dir, "plays"), load(spark, base_dir, "player_registry"), before
        ),
    )


def age_curve_from_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of scoring per game from one season to the next, by position and age band."""
    return valuation.age_curve_from_history(load(spark, base_dir, "weekly_player_stats"), load(spark, base_dir, "player_registry"))


def auction_backtest(spark: SparkSession, base_dir: str, season: int = CURRENT_SEASON) -> DataFrame:
    """Last season's auction prices against those that the points then scored would have earned."""
    return valuation.auction_backtest(Staging(spark).write(_priced(spark, base_dir, season)), load(spark, base_dir, "weekly_player_stats"), season)


def season_points_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points per week expected of each player in the current and the coming season, from the seasons before each."""
    return valuation.season_points_forecast(
        load(spark, base_dir, "weekly_player_stats"), load(spark, base_dir, "player_registry"), [CURRENT_SEASON, PROJECTION_SEASON]
    )


def defense_matchup_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points that each defense allows by position, corrected for the players it faced."""
    return matchups.defense_matchup_ratings(load(spark, base_dir, "weekly_player_stats"))
