"""Streaming versions of the curated and derived tables.

Landed files are read with Structured Streaming's file source. Every query
keeps its progress in a checkpoint under the session's checkpoint folder, so a
restart, in a new application too, resumes from the last committed micro-batch. Results are kept in
published tables updated by `foreachBatch`:

* Counts and sums (team dropbacks, receiving production) are Spark stateful
  aggregations in update mode: each micro-batch emits the changed groups with
  their full totals, which replace the stored rows of those keys. Replaying a
  batch therefore writes the same totals again.
* Keyed tables (snap counts, latest weekly lines, projection documents) keep
  one row for each key, ranked weekly lines keep every row and rank when read.

A micro-batch appends its rows to the seasons that it touches, under its own
number, so a batch that is replayed after a restart is applied once. See
`gridspark.plans.merged` for how readers merge them.

No watermark is used: late rows are accepted whatever their lag, and the only
state kept by Spark is one running total per output key.

The jobs below run with `availableNow` (process everything landed, then stop)
and return the published table; long-running deployments use the same
builders with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.operators import landing, routes
from gridspark.operators.curation import skill_only
from gridspark.plans import catalog, merged, pipelines
from gridspark.session import Folder, checkpoint_root
from gridspark.settings import CURRENT_SEASON, MIN_ROUTES, ROUTE_POSITIONS, ROUTE_SEASONS, ROUTE_TABLE_COMMENT
from gridspark.sources import projections as proj
from gridspark.sources.landed import in_seasons, load, table_path

NAMESPACE_PREFIX = "gridspark_stream"
BATCH_BYTES = 64 * 2**30


def landed_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream what lands for table `name` in `base_dir` (schema taken from what is there already).

    A micro-batch takes as many files as fit into BATCH_BYTES, one at least.

    A table is a folder `<name>.parquet` to which files are added, or a single
    file of that name. The folder is streamed itself, so files that land later
    are picked up whatever they are called.
    """
    path = table_path(base_dir, name)
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if Folder(spark, path).exists():
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def checkpoint_location(spark: SparkSession, namespace: str, table: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{namespace}/{table}"


def run_to_table(
    stream: DataFrame,
    namespace: str,
    table: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    quarantine: str | None = None,
):
    """Start `stream` with a checkpointed `foreachBatch` sink; with `available_now`, wait for it to finish.

    A stream without progress reads everything from the start and numbers its
    batches anew. Tables left by an earlier checkpoint are emptied for it, or
    its first batches would be taken for replays.
    """
    spark = stream.sparkSession
    if not Folder(spark, f"{checkpoint_location(spark, namespace, table)}/offsets").exists():
        for name in filter(None, (table, quarantine)):
            merged.empty(spark, namespace, name)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location(spark, namespace, table))
        .foreachBatch(sink)
        .queryName(f"{namespace}_{table}")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return catalog.fresh_table(spark, namespace, table)
    return writer.trigger(processingTime="1 minute").start()


def _run_totals(totals: DataFrame, namespace: str, table: str, key: list[str], available_now: bool):
    """Keep running totals in a merged table, which is there, empty, before the first batch."""
    rows = merged.newest_by(key)
    merged.create(totals.sparkSession, totals.schema, namespace, table, rows)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merged.add_batch(batch, namespace, table, rows, batch_id)

    return run_to_table(totals, namespace, table, sink, "update", available_now)


def team_dropbacks_stream(spark: SparkSession, base_dir: str, namespace: str, available_now: bool = True):
    """Team dropbacks per game kept current as play-by-play lands; late rows update their game."""
    plays = in_seasons(landed_stream(spark, base_dir, "plays"), ROUTE_SEASONS).where(routes.is_dropback())
    counts = plays.groupBy("season", "week", "game_id", F.col("posteam").alias("team")).agg(
        F.count(F.lit(1)).alias("team_dropbacks")
    )
    return _run_totals(counts, namespace, "team_dropbacks", ["season", "week", "game_id", "team"], available_now)


def receiving_production_stream(spark: SparkSession, base_dir: str, namespace: str, available_now: bool = True):
    """Season targets and receiving yards per player kept current from streaming weekly lines."""
    weekly = in_seasons(landed_stream(spark, base_dir, "weekly_player_stats"), ROUTE_SEASONS)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    sums = weekly.groupBy("season", F.col("player_id").alias("gsis_id")).agg(total("targets"), total("receiving_yards"))
    return _run_totals(sums, namespace, "receiving_production", ["season", "gsis_id"], available_now)


def snap_shares_stream(spark: SparkSession, base_dir: str, namespace: str, available_now: bool = True):
    """Each skill player's summed snap share per game, as snap counts land."""
    snaps = in_seasons(landed_stream(spark, base_dir, "game_snaps"), ROUTE_SEASONS).where(F.col("position").isin(list(ROUTE_POSITIONS)))
    key = ["season", "week", "game_id", "team", "pfr_player_id", "player", "position"]
    shares = snaps.groupBy(*key).agg(F.sum(F.col("offense_pct").cast("decimal(12,4)")).cast("decimal(18,4)").alias("snap_share"))
    return _run_totals(shares, namespace, "snap_shares", key, available_now)


def route_efficiency_stream(
    spark: SparkSession, base_dir: str, namespace: str, min_routes: int = MIN_ROUTES, available_now: bool = True
):
    """The route table, current as plays, snap counts and stat lines land in any order.

    Three streams keep totals per game and per player-season. The route table
    is a view that joins them, so a late game adds its own few rows and reads
    nothing else, and whichever of a game's feeds lands first waits for the
    others. The player registry is read as a whole each time the streams start.
    Returns the table, or the running queries.
    """
    catalog.publish(routes.pfr_gsis_crosswalk(load(spark, base_dir, "player_registry")), namespace, "player_crosswalk")
    started = [build(spark, base_dir, namespace, available_now=available_now)
               for build in (team_dropbacks_stream, snap_shares_stream, receiving_production_stream)]
    name = lambda table: catalog.qualified(namespace, table)
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {name(pipelines.ROUTE_TABLE)} COMMENT {catalog.quote(ROUTE_TABLE_COMMENT)} AS
        {routes.ROUTES_FROM_TOTALS_SQL.format(
            dropbacks=name("team_dropbacks"), shares=name("snap_shares"), crosswalk=name("player_crosswalk"),
            production=name("receiving_production"), min_routes=min_routes)}""")
    return catalog.fresh_table(spark, namespace, pipelines.ROUTE_TABLE) if available_now else started


def curated_snaps_stream(spark: SparkSession, base_dir: str, namespace: str, season: int = CURRENT_SEASON,
                         available_now: bool = True):
    """Skill-position snap counts of a season merged from landed snap files, one row per game and player."""
    snaps = skill_only(in_seasons(landed_stream(spark, base_dir, "game_snaps"), season))

    def sink(batch: DataFrame, batch_id: int) -> None:
        pipelines.merge_snap_batch(batch, namespace, "snap_counts", batch_id)

    return run_to_table(snaps, namespace, "snap_counts", sink, "append", available_now)


def weekly_latest_stream(spark: SparkSession, base_dir: str, namespace: str, available_now: bool = True):
    """Latest version of each player-week line as lines and corrections land, in any order."""
    weekly = landed_stream(spark, base_dir, "weekly_player_stats")

    def sink(batch: DataFrame, batch_id: int) -> None:
        pipelines.merge_weekly_batch(batch, namespace, "weekly_stats_latest", "weekly_stats_quarantine", batch_id)

    return run_to_table(weekly, namespace, "weekly_stats_latest", sink, "append", available_now, "weekly_stats_quarantine")


def projection_ingest_stream(spark: SparkSession, base_dir: str, namespace: str, available_now: bool = True):
    """Parse projection documents as they land: one stat map per player and season, non-objects quarantined."""
    docs = landed_stream(spark, base_dir, "season_projections")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merged.add_batch(proj.ingest_projections(batch), namespace, "projections", merged.newest_by(proj.PROJECTION_KEY), batch_id)
        merged.add_batch(proj.projection_quarantine(batch), namespace, "projection_quarantine", merged.every_row, batch_id)

    return run_to_table(docs, namespace, "projections", sink, "append", available_now, "projection_quarantine")


def _ranked_lines(columns: Sequence[str], changes: str) -> str:
    """Every line with its competition rank by points, as `curate_weekly_stats` ranks them.

    Lines are counted by their points first, so that a week with very many lines is ranked by its distinct points.
    """
    group, points = "season, week, position", "fantasy_points_ppr"
    return f"""
    WITH counted AS (
      SELECT {group}, {points}, count(*) AS n FROM {changes} WHERE {points} IS NOT NULL AND NOT isnan({points}) GROUP BY {group}, {points}
    ), ranked AS (
      SELECT {group}, {points}, CAST(1 + coalesce(sum(n) OVER (
        PARTITION BY {group} ORDER BY {points} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT) AS weekly_positional_rank
      FROM counted
    )
    SELECT {", ".join(f"c.`{c}`" for c in columns)}, r.weekly_positional_rank
    FROM {changes} c LEFT JOIN ranked r
      ON c.season = r.season AND c.week = r.week AND c.position = r.position AND c.{points} = r.{points}"""


def weekly_rank_stream(spark: SparkSession, base_dir: str, namespace: str, season: int = CURRENT_SEASON,
                       available_now: bool = True):
    """Curated weekly lines of a season with positional ranks that take in every line landed so far."""
    weekly = landed_stream(spark, base_dir, "weekly_player_stats")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merged.add_batch(skill_only(in_seasons(batch, season)), namespace, "player_stats", _ranked_lines, batch_id)

    return run_to_table(weekly, namespace, "player_stats", sink, "append", available_now)


# ---------------------------------------------------------------- jobs over a landed folder

def stream_team_dropbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_dropbacks_stream(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))


def stream_receiving_production(spark: SparkSession, base_dir: str) -> DataFrame:
    return receiving_production_stream(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))


def stream_curated_snaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return curated_snaps_stream(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))


def stream_weekly_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_latest_stream(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))


def stream_projection_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return projection_ingest_stream(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))


def stream_weekly_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_rank_stream(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))


def stream_route_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_efficiency_stream(spark, base_dir, catalog.fresh_namespace(spark, NAMESPACE_PREFIX))
