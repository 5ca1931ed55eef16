"""End-to-end refreshes: build tables from the landed feeds and publish them.

* `curation_refresh` publishes the five curated tables of one season.
* `route_refresh` publishes the route-efficiency table with its method caveat.
* `default_refresh` is the default run: both of the above, no valuation.
* `auction_refresh` publishes the auction board in the valuation namespace.
* `incremental_route_refresh` recomputes only the given seasons of the
  published route table and keeps every other season's rows.
* `history_backfill` loads seasons of the curated tables into history tables
  stored by season.

Each returns the published row counts (or the table) read back from the
catalog.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.plans import catalog, jobs, merged, releases
from gridspark.operators import landing
from gridspark.operators.ranking import in_ordered_files
from gridspark.settings import CURRENT_SEASON, MIN_ROUTES, PROJECTION_SEASON, ROUTE_SEASONS, ROUTE_TABLE_COMMENT
from gridspark.sources.landed import load
from gridspark.operators import routes

CURATED_TABLES = ("players", "player_stats", "snap_counts", "nextgen_stats", "ff_opportunity")
ROUTE_TABLE = "yprr_proxy"
AUCTION_TABLE = "player_auction_values"
#: The orders in which both tables are read: latest season and most yards per route first; best rank first.
ROUTE_ORDER = [("season", False), ("yprr_est", False), ("gsis_id", True), ("player", True), ("position", True), ("team", True)]
AUCTION_ORDER = [("rank", True)]


def curated_tables(spark: SparkSession, base_dir: str, season: int = CURRENT_SEASON) -> dict[str, DataFrame]:
    """The five curated tables of a season, as lazy plans keyed by table name."""
    return {
        "players": jobs.curate_players(spark, base_dir),
        "player_stats": jobs.curate_weekly_stats(spark, base_dir, season),
        "snap_counts": jobs.curate_snap_counts(spark, base_dir, season),
        "nextgen_stats": jobs.curate_tracking_stats(spark, base_dir, season),
        "ff_opportunity": jobs.curate_opportunity(spark, base_dir, season),
    }


def curation_refresh(spark: SparkSession, base_dir: str, namespace: str, season: int = CURRENT_SEASON) -> DataFrame:
    """Replace the five curated tables together and report their row counts read back after the writes."""
    releases.publish_together(curated_tables(spark, base_dir, season), namespace)
    return catalog.row_counts(spark, namespace, CURATED_TABLES)


def route_table(
    spark: SparkSession, base_dir: str, seasons: Iterable[int] | None = None, min_routes: int = MIN_ROUTES
) -> DataFrame:
    seasons = list(seasons) if seasons else list(ROUTE_SEASONS)
    return routes.route_efficiency(
        load(spark, base_dir, "game_snaps"), load(spark, base_dir, "plays"),
        load(spark, base_dir, "player_registry"), load(spark, base_dir, "weekly_player_stats"),
        seasons, min_routes,
    )


def publish_routes(route_rows: DataFrame, namespace: str) -> None:
    """Replace the route table, with its caveat as comment."""
    releases.publish_together({ROUTE_TABLE: stored_routes(route_rows)}, namespace, {ROUTE_TABLE: ROUTE_TABLE_COMMENT})


def stored_routes(route_rows: DataFrame) -> DataFrame:
    """Route rows as they are stored: in reading order, with files of one season each."""
    return in_ordered_files(route_rows, ROUTE_ORDER, apart="season")


def publish_auction(board: DataFrame, namespace: str) -> None:
    """Replace the auction board, stored by rank."""
    catalog.publish(in_ordered_files(board, AUCTION_ORDER), namespace, AUCTION_TABLE)


def route_refresh(
    spark: SparkSession, base_dir: str, namespace: str, seasons: Iterable[int] | None = None, min_routes: int = MIN_ROUTES
) -> DataFrame:
    """Replace the route table (an empty or missing season list means the default seasons) and set its caveat."""
    publish_routes(route_table(spark, base_dir, seasons, min_routes), namespace)
    return catalog.fresh_table(spark, namespace, ROUTE_TABLE)


def default_tables(
    spark: SparkSession, base_dir: str, season: int = CURRENT_SEASON, route_seasons: Iterable[int] | None = None
) -> dict[str, DataFrame]:
    """The six tables of the default run: the curated tables of a season and the route table."""
    return {**curated_tables(spark, base_dir, season), ROUTE_TABLE: stored_routes(route_table(spark, base_dir, route_seasons))}


def default_refresh(spark: SparkSession, base_dir: str, namespace: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """The default run: curated tables of the current season and the route table, no valuation.

    Readers see all six change at one moment.
    """
    releases.publish_together(default_tables(spark, base_dir, route_seasons=seasons), namespace, {ROUTE_TABLE: ROUTE_TABLE_COMMENT})
    return catalog.row_counts(spark, namespace, CURATED_TABLES + (ROUTE_TABLE,))


def auction_refresh(
    spark: SparkSession, base_dir: str, namespace: str, season: int = PROJECTION_SEASON, run_instant: datetime | None = None
) -> DataFrame:
    """Publish the auction board of a projection season in the valuation namespace."""
    publish_auction(jobs.auction_values(spark, base_dir, season, run_instant), namespace)
    return catalog.fresh_table(spark, namespace, AUCTION_TABLE)


def incremental_route_refresh(
    spark: SparkSession, base_dir: str, namespace: str, seasons: Iterable[int], min_routes: int = MIN_ROUTES
) -> DataFrame:
    """Recompute the given seasons of the published route table; other seasons keep their rows.

    Without seasons the table stays as it is; where there is none yet, every season is built.

    Only the refreshed seasons are read from the landed feeds (the season
    filter reaches every scan). The published table is small next to its
    inputs, so the kept seasons are carried into the new version and the
    swap stays atomic; the table comment is set again after the swap.
    """
    wanted = sorted(set(seasons))
    if not wanted and catalog.table_exists(spark, namespace, ROUTE_TABLE):
        return catalog.fresh_table(spark, namespace, ROUTE_TABLE)
    fresh = route_table(spark, base_dir, wanted, min_routes)
    current = catalog.read_table(spark, namespace, ROUTE_TABLE)
    if current is not None:
        fresh = current.where(~F.col("season").isin(wanted)).unionByName(fresh)
    publish_routes(fresh, namespace)
    return catalog.fresh_table(spark, namespace, ROUTE_TABLE)


def store_game_feeds(spark: SparkSession, base_dir: str, namespace: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Snap counts and plays, stored by the season, week and team on which route estimates join them.

    Every estimate from these tables, whatever its seasons and thresholds,
    finds both sides of the join where it needs them.
    """
    store = lambda table, team: catalog.store_bucketed(load(spark, base_dir, table), namespace, table, ["season", "week", team], buckets)
    return store("game_snaps", "team"), store("plays", "posteam")


def history_backfill(spark: SparkSession, base_dir: str, namespace: str, seasons: Iterable[int] = ROUTE_SEASONS) -> DataFrame:
    """Load seasons of the four season-keyed curated tables into their history tables.

    Exactly the given seasons are replaced. Returns the rows that each table
    then holds for each of them, 0 where there are none.
    """
    seasons = sorted(set(seasons))
    tables = {
        "player_stats_history": jobs.curate_weekly_stats(spark, base_dir, seasons),
        "snap_counts_history": jobs.curate_snap_counts(spark, base_dir, seasons),
        "nextgen_stats_history": jobs.curate_tracking_stats(spark, base_dir, seasons),
        "ff_opportunity_history": jobs.curate_opportunity(spark, base_dir, seasons),
    }
    asked = spark.createDataFrame([(t, s) for t in tables for s in seasons], "table_name string, season int")
    counts = asked.select("*", F.lit(0).cast("long").alias("rows"))
    for table, df in tables.items():
        catalog.replace_seasons(df, namespace, table, seasons)
        held = catalog.fresh_table(spark, namespace, table).where(F.col("season").isin(seasons))
        counts = counts.unionByName(held.groupBy("season").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(table)))
    return counts.groupBy("table_name", "season").agg(F.sum("rows").alias("row_count"))


def merge_snap_batch(batch: DataFrame, namespace: str, table: str = "snap_counts_curated", batch_id: int | None = None) -> bool:
    """Merge landed snap rows into the curated snap table, one row per game and player.

    Rows that share a key are re-landed copies, so loading the same rows again,
    in any split or order, changes nothing.
    """
    return merged.add_batch(batch, namespace, table, merged.newest_by(["season", *landing.SNAP_KEY]), batch_id)


def merge_weekly_batch(
    batch: DataFrame, namespace: str, table: str = "weekly_stats_latest",
    quarantine_table: str = "weekly_stats_quarantine", batch_id: int | None = None,
) -> bool:
    """Upsert weekly stat lines: per season, week and player the greatest ingested_at wins.

    A late-arriving older version never overwrites a newer one. Rows with null
    player_id are appended to the quarantine table instead. It records its own
    batches, so a replay after a stop between the two completes it without
    appending twice.
    """
    keyed, unkeyed = F.col("player_id").isNotNull(), F.col("player_id").isNull()
    changed = merged.add_batch(batch.where(keyed), namespace, table, merged.newest_by(landing.WEEKLY_KEY, "ingested_at"), batch_id)
    merged.add_batch(batch.where(unkeyed), namespace, quarantine_table, merged.every_row, batch_id)
    return changed
