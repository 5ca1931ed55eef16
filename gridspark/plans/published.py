"""Jobs that publish into a new, empty namespace and read the results back.

Each job creates its own namespace (a unique name under the session's
warehouse), runs a refresh into it and returns what the catalog then holds,
so the result reflects the write and not just the plan that fed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators import routes
from gridspark.operators.ranking import global_row_number
from gridspark.plans import catalog, jobs, pipelines
from gridspark.settings import PROJECTION_SEASON, ROUTE_SEASONS
from gridspark.sources.landed import load

NAMESPACE_PREFIX = "gridspark"


def curation_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the five curated tables of the current season; their row counts read back."""
    ns = catalog.fresh_namespace(spark, NAMESPACE_PREFIX)
    return pipelines.curation_refresh(spark, base_dir, ns)


def default_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default run into a new namespace: five curated tables and the route table."""
    ns = catalog.fresh_namespace(spark, NAMESPACE_PREFIX)
    return pipelines.default_refresh(spark, base_dir, ns)


def dataset_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every table of the namespace after the default run."""
    ns = catalog.fresh_namespace(spark, NAMESPACE_PREFIX)
    pipelines.default_refresh(spark, base_dir, ns)
    return catalog.row_counts(spark, ns)


def published_table_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    """After the default run, probe the route table (present) and the auction board (absent)."""
    ns = catalog.fresh_namespace(spark, NAMESPACE_PREFIX)
    pipelines.default_refresh(spark, base_dir, ns)
    return catalog.probe_tables(spark, ns, [pipelines.ROUTE_TABLE, pipelines.AUCTION_TABLE])


def route_table_comment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the route table and read its comment back from the catalog."""
    ns = catalog.fresh_namespace(spark, NAMESPACE_PREFIX)
    pipelines.route_refresh(spark, base_dir, ns)
    comment = catalog.table_comment(spark, ns, pipelines.ROUTE_TABLE)
    return spark.createDataFrame([(pipelines.ROUTE_TABLE, comment)], "table_name string, comment string")


def incremental_route_refresh(spark: SparkSession, base_dir: str, seasons=(2024, 2025)) -> DataFrame:
    """Publish every route season, then refresh only `seasons`; the whole table afterwards."""
    ns = catalog.fresh_namespace(spark, NAMESPACE_PREFIX)
    pipelines.route_refresh(spark, base_dir, ns, ROUTE_SEASONS)
    return pipelines.incremental_route_refresh(spark, base_dir, ns, seasons)


def _published(df: DataFrame, table: str, comment: str | None = None) -> DataFrame:
    """Replace `table` in a new namespace with `df` and return what the catalog then holds."""
    ns = catalog.fresh_namespace(df.sparkSession, NAMESPACE_PREFIX)
    catalog.publish(df, ns, table, comment)
    return catalog.fresh_table(df.sparkSession, ns, table)


def curate_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the skill players with their platform ids."""
    return _published(jobs.curate_players(spark, base_dir), "players")


def curate_weekly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the current season's weekly lines with their positional rank."""
    return _published(jobs.curate_weekly_stats(spark, base_dir), "player_stats")


def curate_snap_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the current season's snap counts."""
    return _published(jobs.curate_snap_counts(spark, base_dir), "snap_counts")


def curate_tracking_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the current season's tracking feeds as one table."""
    return _published(jobs.curate_tracking_stats(spark, base_dir), "nextgen_stats")


def curate_opportunity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the current season's expected-points rows."""
    return _published(jobs.curate_opportunity(spark, base_dir), "ff_opportunity")


def route_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the route table with its caveat."""
    ns = catalog.fresh_namespace(spark, NAMESPACE_PREFIX)
    return pipelines.route_refresh(spark, base_dir, ns)


def auction_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the auction board."""
    return pipelines.auction_refresh(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))


def _stored_rows(table: DataFrame, name: str, order: list[tuple[str, bool]], season: Column, player: str) -> DataFrame:
    """Each row's place in the reading order of a published table, and the number of the file that holds it."""
    numbered = global_row_number(table.select("*", F.input_file_name().alias("__path")), order, "place")
    files = numbered.groupBy("__path").agg(F.min("place").alias("__first"))
    file_no = F.row_number().over(Window.partitionBy().orderBy("__first")).alias("file_no")  # one row for each file
    return numbered.join(files.select("__path", file_no), "__path").select(
        F.lit(name).alias("table_name"), "place", season.cast("int").alias("season"), F.col(player).alias("player_id"), "file_no"
    )


def ordered_publication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the route table and the auction board; where each row is stored, in the order in which the tables are read.

    Files cover separate ranges of that order, and those of the route table
    one season each, so a reader of one season or of the top of the board
    opens few of them.
    """
    by_route = pipelines.route_refresh(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))
    board = pipelines.auction_refresh(spark, base_dir, catalog.fresh_namespace(spark, f"{NAMESPACE_PREFIX}_valuation"))
    return _stored_rows(by_route, pipelines.ROUTE_TABLE, pipelines.ROUTE_ORDER, F.col("season"), "gsis_id").unionByName(
        _stored_rows(board, pipelines.AUCTION_TABLE, pipelines.AUCTION_ORDER, F.lit(PROJECTION_SEASON), "player_id")
    )


def auction_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the auction board of the projection season into a new valuation namespace and read it back."""
    ns = catalog.fresh_namespace(spark, f"{NAMESPACE_PREFIX}_valuation")
    return pipelines.auction_refresh(spark, base_dir, ns)


def draft_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the auction board with last season's figures into a new valuation namespace and read it back."""
    ns = catalog.fresh_namespace(spark, f"{NAMESPACE_PREFIX}_valuation")
    catalog.publish(jobs.draft_board(spark, base_dir), ns, "draft_board")
    return catalog.fresh_table(spark, ns, "draft_board")


def curated_history_backfill(spark: SparkSession, base_dir: str, seasons=ROUTE_SEASONS) -> DataFrame:
    """Publish the curated tables of many seasons, stored by season; rows per table and season read back."""
    return pipelines.history_backfill(spark, base_dir, catalog.fresh_namespace(spark, f"{NAMESPACE_PREFIX}_history"), seasons)


def colocated_route_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated routes from snap counts and plays that are stored together, joined where they lie."""
    ns = catalog.fresh_namespace(spark, f"{NAMESPACE_PREFIX}_feeds")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return routes.estimated_routes(*pipelines.store_game_feeds(spark, base_dir, ns, buckets), load(spark, base_dir, "player_registry"))
