"""Curated tables against reference SQL and worked examples of ranking, stacking and id enrichment."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gridspark.operators import curation
from gridspark.plans import jobs
from gridspark.sources.landed import load_id_map
from oracle import assert_same_rows

CASES = [
    ("curate_players", curation.CURATE_PLAYERS_SQL),
    ("curate_weekly_stats", curation.CURATE_WEEKLY_STATS_SQL),
    ("curate_snap_counts", curation.CURATE_SNAP_COUNTS_SQL),
    ("curate_tracking_stats", curation.CURATE_TRACKING_STATS_SQL),
    ("curate_opportunity", curation.CURATE_OPPORTUNITY_SQL),
    ("weekly_stats_with_platform_ids", curation.WEEKLY_STATS_WITH_PLATFORM_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sql, folder):
    base = f"{data_dir}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, sql)


def test_competition_rank_with_ties_null_and_nan(spark):
    rows = [("a", 5.0), ("b", 5.0), ("c", None), ("d", 1.0), ("e", float("nan")), ("f", 0.0), ("g", -0.0)]
    df = spark.createDataFrame(
        [(pid, 2025, 1, "WR", pts) for pid, pts in rows],
        "player_id string, season int, week int, position string, fantasy_points_ppr double",
    )
    got = {r.player_id: r.weekly_positional_rank for r in curation.curate_weekly_stats(df, 2025).collect()}
    assert got == {"a": 1, "b": 1, "c": None, "d": 3, "e": None, "f": 4, "g": 4}


def test_lowercase_position_is_not_skill(spark):
    df = spark.createDataFrame([(2025, "wr"), (2025, None), (2025, "WR")], "season int, position string")
    assert curation.curate_snap_counts(df, 2025).count() == 1


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([(2025, "QB", 1)], "season int, player_position string, a int")
    b = spark.createDataFrame([(2025, "WR", 2)], "season int, player_position string, c int")
    c = spark.createDataFrame([(2025, "K", 3)], "season int, player_position string, a int")
    out = curation.curate_tracking_stats(a, b, c, 2025)
    assert out.columns == ["season", "player_position", "a", "c"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(2025, "QB", 1, None), (2025, "WR", None, 2)], key=str)


def test_null_ids_never_match_unless_asked(spark):
    reg = spark.createDataFrame([(None, "QB", "x")], "gsis_id string, position string, display_name string")
    ids = spark.createDataFrame([(None, "S1", "XX"), (None, "S2", "XX")], "gsis_id string, sleeper_id string, position string")
    plain = curation.curate_players(reg, ids).collect()
    assert len(plain) == 1 and plain[0].sleeper_id is None and plain[0].position == "QB"
    assert curation.curate_players(reg, ids, null_safe=True).count() == 2


def test_rank_never_uses_a_python_udf(spark, sf001):
    plan = jobs.curate_weekly_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_id_map_comes_from_its_copy_when_damaged_or_missing(spark, tmp_path):
    # Players are made up for the test.
    (tmp_path / "map.csv").write_text(
        "mfl_id,gsis_id,sleeper_id,espn_id,yahoo_id,pfr_id,name,merge_name,position,team,birthdate,db_season\n"
        '007,,NA,,,,"Lee, ""Cy""\nJr.", cy lee ,WR,FA,2001-02-03,2025\n'
    )
    (tmp_path / "damaged.parquet").write_bytes(b"PAR1 this is no table PAR1")
    for primary in ("damaged.parquet", "missing.parquet"):
        (row,) = load_id_map(spark, str(tmp_path / primary), str(tmp_path / "map.csv")).collect()
        assert (row.mfl_id, row.gsis_id, row.sleeper_id, row.name, row.merge_name) == ("007", None, "NA", 'Lee, "Cy"\nJr.', " cy lee ")


def test_id_map_copy_keeps_awkward_text(spark, scratch):
    """Made-up values that CSV readers often change; only empty text comes back as null."""
    values = ["007", "NA", "null", " outer ", 'a "quoted" one', "a,b", "two\nlines", "carriage\r\nreturn", "back\\slash", '\\"', "Žœ漢", "#5", "-", None, ""]
    rows = [(f"{i:04}", v) for i, v in enumerate(values)]
    ids = spark.createDataFrame(rows, "mfl_id string, gsis_id string")
    whole = ids.select("*", *[F.lit(None).cast("string").alias(c) for c in ("sleeper_id", "espn_id", "yahoo_id", "pfr_id")],
                       F.col("gsis_id").alias("name"), *[F.lit("x").alias(c) for c in ("merge_name", "position", "team")],
                       F.lit("1999-12-31").cast("date").alias("birthdate"), F.lit(2025).alias("db_season"))
    for quoted in (True, False):
        copy = f"{scratch}/awkward_ids_{quoted}.csv"
        whole.coalesce(1).write.csv(copy, header=True, quoteAll=quoted, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        back = load_id_map(spark, f"{scratch}/no_such_file.parquet", copy)
        assert {(r.mfl_id, r.gsis_id, r.name) for r in back.collect()} == {(i, v or None, v or None) for i, v in rows}
        assert back.where("birthdate = '1999-12-31' AND db_season = 2025 AND sleeper_id IS NULL").count() == len(rows)
