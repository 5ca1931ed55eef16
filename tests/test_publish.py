"""Publishing: atomic replace, comments, audit, probe, merges, incremental refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridspark.operators import landing, routes
from gridspark.plans import catalog, jobs, merged, pipelines, published
from gridspark.settings import ROUTE_TABLE_COMMENT
from gridspark.sources.landed import load
from oracle import assert_same_rows


def test_replace_swaps_whole_versions_and_keeps_comment(spark):
    ns = catalog.fresh_namespace(spark, "t_publish")
    catalog.publish(spark.range(3), ns, "t", "first")
    old = catalog.table_location(spark, ns, "t")
    catalog.publish(spark.range(5), ns, "t", "second")
    assert catalog.table_location(spark, ns, "t") != old
    assert spark.table(f"{ns}.t").count() == 5
    assert catalog.table_comment(spark, ns, "t") == "second"


def test_failed_write_leaves_table_untouched(spark):
    ns = catalog.fresh_namespace(spark, "t_publish")
    catalog.publish(spark.range(4), ns, "t")
    before = catalog.table_location(spark, ns, "t")
    broken = spark.range(100).repartition(4).select(
        F.when(F.col("id") == 77, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        catalog.publish(broken, ns, "t")
    assert catalog.table_location(spark, ns, "t") == before
    assert spark.table(f"{ns}.t").count() == 4


def test_audit_and_probe(spark):
    ns = catalog.fresh_namespace(spark, "t_publish")
    catalog.publish(spark.range(2), ns, "a")
    catalog.publish(spark.range(0), ns, "empty")
    assert {r.table_name: r.row_count for r in catalog.row_counts(spark, ns).collect()} == {"a": 2, "empty": 0}
    probe = {r.table_name: (r.present, r.row_count) for r in catalog.probe_tables(spark, ns, ["a", "zz"]).collect()}
    assert probe == {"a": (True, 2), "zz": (False, None)}


def test_default_refresh_counts_equal_query_counts(spark, sf001):
    counts = {r.table_name: r.row_count for r in published.default_refresh(spark, sf001).collect()}
    assert counts == {
        "players": jobs.curate_players(spark, sf001).count(),
        "player_stats": jobs.curate_weekly_stats(spark, sf001).count(),
        "snap_counts": jobs.curate_snap_counts(spark, sf001).count(),
        "nextgen_stats": jobs.curate_tracking_stats(spark, sf001).count(),
        "ff_opportunity": jobs.curate_opportunity(spark, sf001).count(),
        "yprr_proxy": jobs.route_efficiency(spark, sf001).count(),
    }


def test_route_comment_and_probe(spark, sf001):
    row = published.route_table_comment(spark, sf001).first()
    assert row.table_name == "yprr_proxy" and row.comment == ROUTE_TABLE_COMMENT
    probe = {r.table_name: (r.present, r.row_count) for r in published.published_table_probe(spark, sf001).collect()}
    assert probe["player_auction_values"] == (False, None) and probe["yprr_proxy"][0]


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    assert_same_rows(published.incremental_route_refresh(spark, sf001), sf001, routes.ROUTE_EFFICIENCY_SQL)


def test_incremental_refresh_keeps_other_seasons(spark, sf001):
    ns = catalog.fresh_namespace(spark, "t_publish")
    pipelines.route_refresh(spark, sf001, ns, [2012, 2013])
    pipelines.incremental_route_refresh(spark, sf001, ns, [2020])
    seasons = {r.season for r in spark.table(f"{ns}.yprr_proxy").select("season").distinct().collect()}
    assert seasons == {2012, 2013, 2020}
    assert catalog.table_comment(spark, ns, "yprr_proxy") == ROUTE_TABLE_COMMENT


def test_incremental_refresh_of_no_season_changes_nothing(spark, sf001):
    ns = catalog.fresh_namespace(spark, "t_publish")
    before = sorted(map(tuple, pipelines.route_refresh(spark, sf001, ns, [2012]).collect()))
    assert before and sorted(map(tuple, pipelines.incremental_route_refresh(spark, sf001, ns, []).collect())) == before


def test_registered_refreshes_return_what_the_catalog_holds(spark, sf001):
    for name in ("curate_players", "curate_snap_counts", "route_efficiency"):
        table, lazy = getattr(published, name)(spark, sf001), getattr(jobs, name)(spark, sf001)
        assert table.inputFiles() and "warehouse" in table.inputFiles()[0]
        assert table.count() == lazy.count() and table.columns == lazy.columns


def test_snap_merge_is_idempotent_in_any_split(spark, odd):
    ns = catalog.fresh_namespace(spark, "t_publish")
    snaps = load(spark, odd, "game_snaps")
    pipelines.merge_snap_batch(snaps.where("week % 2 = 1"), ns, batch_id=0)
    pipelines.merge_snap_batch(snaps, ns, batch_id=1)
    pipelines.merge_snap_batch(snaps.where("week % 2 = 0"), ns)
    assert_same_rows(catalog.fresh_table(spark, ns, "snap_counts_curated"), odd, landing.SNAPS_DEDUP_SQL)


def test_weekly_upsert_replay_is_skipped(spark, sf001):
    ns = catalog.fresh_namespace(spark, "t_publish")
    weekly = load(spark, sf001, "weekly_player_stats")
    newer = weekly.where("ingested_at >= timestamp'2020-01-01'")
    older = weekly.where("ingested_at < timestamp'2020-01-01'")
    assert pipelines.merge_weekly_batch(newer, ns, batch_id=0)
    assert pipelines.merge_weekly_batch(older, ns, batch_id=1)
    assert not pipelines.merge_weekly_batch(older, ns, batch_id=1)
    assert_same_rows(catalog.fresh_table(spark, ns, "weekly_stats_latest"), sf001, landing.WEEKLY_LATEST_SQL)
    unkeyed = weekly.where(F.col("player_id").isNull()).count()
    assert spark.table(f"{ns}.weekly_stats_quarantine").count() == unkeyed


def test_merge_leaves_other_seasons_alone_and_completes_a_stopped_batch(spark):
    ns = catalog.fresh_namespace(spark, "t_publish")
    rows = lambda *r: spark.createDataFrame(list(r), "k int, season int, v string")
    merge = lambda df, batch_id: merged.add_batch(df, ns, "t", merged.every_row, batch_id)
    merge(rows((1, 2020, "a"), (2, 2021, "b"), (3, None, "c")), 0)
    assert not merge(rows((1, 2020, "a")), 0)
    files = {s: catalog.fresh_table(spark, ns, "t").where(F.col("season") == s).inputFiles() for s in (2020, 2021)}
    merge(rows((4, 2021, "d")), 1)
    after = catalog.fresh_table(spark, ns, "t")
    assert after.columns == ["k", "season", "v"]
    assert after.where("season = 2020").inputFiles() == files[2020] != after.where("season = 2021").inputFiles()
    # Batch 1 had reached 2021 only; its replay adds the rest and 2021 no second time.
    assert merge(rows((4, 2021, "d"), (5, 2020, "e"), (6, None, "f")), 1)
    assert not merge(rows((4, 2021, "d"), (5, 2020, "e"), (6, None, "f")), 1)
    assert sorted(r.k for r in catalog.fresh_table(spark, ns, "t").collect()) == [1, 2, 3, 4, 5, 6]


def test_tables_are_stored_in_reading_order(spark, sf001):
    rows = published.ordered_publication(spark, sf001).collect()
    assert len({(r.table_name, r.place) for r in rows}) == len(rows)
    for table, lazy in (("yprr_proxy", jobs.route_efficiency), ("player_auction_values", jobs.auction_values)):
        stored = sorted((r.place, r.file_no, r.season) for r in rows if r.table_name == table)
        assert [p for p, *_ in stored] == list(range(1, lazy(spark, sf001).count() + 1))
        assert [f for _, f, _ in stored] == sorted(f for _, f, _ in stored)
        assert len({f for _, f, _ in stored}) == len({(f, s) for _, f, s in stored})


def test_a_season_is_read_from_its_own_files(spark, sf001):
    """What the scan hands on under a season filter is that season alone: every other file is skipped by its statistics."""
    published_table = pipelines.route_refresh(spark, sf001, catalog.fresh_namespace(spark, "t_publish"))
    table = spark.read.parquet(*published_table.inputFiles())
    season = table.where("season = 2020")
    assert 0 < season.count() < table.count()
    season.collect()
    execution = season._jdf.queryExecution().executedPlan()
    scan = execution.collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == season.count()


def test_many_small_batches_rewrite_little(spark, monkeypatch):
    """A hundred batches of one season: every row is written again twice at most, and readers find the latest."""
    ns, rewritten, add = catalog.fresh_namespace(spark, "t_publish"), [], merged._add
    monkeypatch.setattr(merged, "_add", lambda *a: (rewritten.extend(p for p in a[-1] if p.level), add(*a)))
    for i in range(100):
        rows = [(k, 2020, f"{i}") for k in (i, i + 1, 0)] + ([(7, None, "n")] if i == 50 else [])
        merged.add_batch(spark.createDataFrame(rows, "k int, season int, v string"), ns, "t", merged.newest_by(["season", "k"]), i)
    assert [p.level for p in rewritten].count(1) == 100 // 8 and [p.level for p in rewritten].count(2) == 100 // 64
    found = {(r.season, r.k): r.v for r in catalog.fresh_table(spark, ns, "t").collect()}
    assert found == {(2020, 0): "99", (None, 7): "n", (2020, 100): "99"} | {(2020, k): str(k) for k in range(1, 100)}
    assert not merged.add_batch(spark.createDataFrame([(0, 2020, "old")], "k int, season int, v string"), ns, "t", merged.newest_by(["season", "k"]), 40)


def test_a_stopped_compaction_changes_nothing(spark, monkeypatch):
    ns, by = catalog.fresh_namespace(spark, "t_publish"), merged.newest_by(["season", "k"])
    batch = lambda i: spark.createDataFrame([(k, 2020, i) for k in range(i % 3, 9, 2)], "k int, season int, v int")
    add, state = merged._add, lambda: sorted(map(tuple, catalog.fresh_table(spark, ns, "t").collect()))
    for i in range(7):
        merged.add_batch(batch(i), ns, "t", by, i)

    def stop_after(spark, namespace, table, path, added):
        add(spark, namespace, table, path, added)
        if added[0].level:
            raise KeyboardInterrupt

    monkeypatch.setattr(merged, "_add", stop_after)
    with pytest.raises(KeyboardInterrupt):
        merged.add_batch(batch(7), ns, "t", by, 7)
    monkeypatch.undo()
    assert len(merged.parts(spark, ns, "t")) == 9
    expected = {}
    for i in range(8):
        expected |= {k: i for k in range(i % 3, 9, 2)}
    assert state() == sorted((k, 2020, v) for k, v in expected.items())
    merged.add_batch(batch(8), ns, "t", by, 8)
    expected |= {k: 8 for k in range(2, 9, 2)}
    assert {p.level for p in merged.parts(spark, ns, "t")} == {1}
    assert state() == sorted((k, 2020, v) for k, v in expected.items())
