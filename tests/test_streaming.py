"""Streams over landed files split into several arrivals, with a stop and restart in the middle."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from gridspark.operators import curation, landing, routes
from gridspark.plans import catalog, jobs, merged
from gridspark.settings import ROUTE_TABLE_COMMENT
from gridspark.sources.landed import load
from gridspark.streaming import streams
from oracle import assert_same_rows


def _land(spark, src_base: str, name: str, folder: str, part: int, parts: int) -> None:
    """Add one hash slice of a landed table to the table's folder."""
    df = load(spark, src_base, name)
    df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_dropbacks_stream_restart_counts_once(spark, odd, folder):
    ns = catalog.fresh_namespace(spark, "t_stream")
    for part in range(3):
        _land(spark, odd, "plays", folder, part, 3)
        out = streams.team_dropbacks_stream(spark, folder, ns)
    assert_same_rows(out, odd, routes.TEAM_DROPBACKS_SQL)


def test_weekly_latest_stream_restart(spark, odd, folder):
    ns = catalog.fresh_namespace(spark, "t_stream")
    for part in range(3):
        _land(spark, odd, "weekly_player_stats", folder, part, 3)
        out = streams.weekly_latest_stream(spark, folder, ns)
    weekly = load(spark, odd, "weekly_player_stats")
    key = ["season", "week", "player_id"]
    newest = weekly.where(F.col("player_id").isNotNull()).groupBy(*key).agg(F.max("ingested_at").alias("m"))
    assert out.count() == newest.count()
    assert out.join(newest, key).where(F.col("ingested_at") != F.col("m")).count() == 0


def test_new_checkpoint_rebuilds_the_tables(spark, odd, folder, monkeypatch):
    """The first batches of a stream that starts over are numbered like old ones, but are no replays."""
    ns = catalog.fresh_namespace(spark, "t_stream")
    for part in range(3):
        _land(spark, odd, "weekly_player_stats", folder, part, 3)
    streams.weekly_latest_stream(spark, folder, ns)
    before = spark.table(f"{ns}.weekly_stats_quarantine").count()
    monkeypatch.setattr(streams, "checkpoint_root", lambda _: f"{folder}/elsewhere")
    _land(spark, odd, "weekly_player_stats", folder, 0, 1)
    out = streams.weekly_latest_stream(spark, folder, ns)
    assert out.count() == jobs.weekly_stats_latest(spark, odd).count()
    assert catalog.fresh_table(spark, ns, "weekly_stats_quarantine").count() == 2 * before


def test_weekly_rank_stream_revises_ranks(spark, odd, folder):
    ns = catalog.fresh_namespace(spark, "t_stream")
    for part in range(3):
        _land(spark, odd, "weekly_player_stats", folder, part, 3)
    out = streams.weekly_rank_stream(spark, folder, ns)
    assert_same_rows(out.select(*jobs.curate_weekly_stats(spark, odd).columns), odd, curation.CURATE_WEEKLY_STATS_SQL)


def test_single_file_streams_match_batch(spark, sf001):
    assert_same_rows(streams.stream_curated_snaps(spark, sf001), sf001, landing.SNAPS_DEDUP_SKILL_2025_SQL)
    assert_same_rows(streams.stream_receiving_production(spark, sf001), sf001, routes.RECEIVING_PRODUCTION_SQL)
    a = sorted(map(tuple, streams.stream_projection_ingest(spark, sf001).collect()), key=str)
    b = sorted(map(tuple, jobs.ingest_projections(spark, sf001).collect()), key=str)
    assert a == b


def test_fifty_files_of_one_season(spark, odd, folder, monkeypatch):
    """One file to a batch leaves a handful of stored parts; without that limit, the files are one batch."""
    lines = load(spark, odd, "weekly_player_stats").where("season = 2024")
    lines.repartition(50).write.parquet(f"{folder}/weekly_player_stats.parquet")
    expected = landing.latest_weekly_lines(lines)
    together = catalog.fresh_namespace(spark, "t_stream")
    assert streams.weekly_latest_stream(spark, folder, together).count() == expected.count()
    assert len(merged.parts(spark, together, "weekly_stats_latest")) == 1
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    ns = catalog.fresh_namespace(spark, "t_stream")
    found = streams.weekly_latest_stream(spark, folder, ns)
    key = ["week", "player_id", "ingested_at"]
    assert sorted(map(tuple, found.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))
    held = merged.parts(spark, ns, "weekly_stats_latest")
    assert max(p.batch for p in held) == 49 and len(held) <= 50 // 8 + 50 % 8


@pytest.mark.parametrize("first", ["plays", "game_snaps", "weekly_player_stats"])
def test_route_table_stream_in_any_order(spark, odd, folder, first):
    """Feeds land in halves, one feed ahead of the others; the streams stop and restart in between."""
    ns = catalog.fresh_namespace(spark, "t_stream")
    load(spark, odd, "player_registry").write.parquet(f"{folder}/player_registry.parquet")
    feeds = ["plays", "game_snaps", "weekly_player_stats"]
    for feed in feeds:
        _land(spark, odd, feed, folder, 0, 2)
    streams.route_efficiency_stream(spark, folder, ns, min_routes=1)
    _land(spark, odd, first, folder, 1, 2)
    streams.route_efficiency_stream(spark, folder, ns, min_routes=1)
    for feed in feeds:
        if feed != first:
            _land(spark, odd, feed, folder, 1, 2)
    found = streams.route_efficiency_stream(spark, folder, ns, min_routes=1)
    assert catalog.table_comment(spark, ns, "yprr_proxy") == ROUTE_TABLE_COMMENT
    assert assert_same_rows(found, odd, routes._route_efficiency_sql(1))


def test_a_late_game_adds_its_own_rows_only(spark, odd, folder):
    ns, plays = catalog.fresh_namespace(spark, "t_stream"), load(spark, odd, "plays").where("season = 2024")
    game = plays.where(routes.is_dropback()).first().game_id
    late, land = F.col("game_id") == game, lambda df: df.coalesce(1).write.mode("append").parquet(f"{folder}/plays.parquet")
    land(plays.where(~late))
    streams.team_dropbacks_stream(spark, folder, ns)
    before = set(merged.parts(spark, ns, "team_dropbacks"))
    land(plays.where(late))
    streams.team_dropbacks_stream(spark, folder, ns)
    (added,) = set(merged.parts(spark, ns, "team_dropbacks")) - before
    assert before < set(merged.parts(spark, ns, "team_dropbacks"))
    stored = spark.table(f"{ns}.team_dropbacks{merged.CHANGES}").where(F.col("batch") == added.batch)
    assert {r.game_id for r in stored.collect()} == {game}
