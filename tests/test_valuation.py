"""Valuation: scoring and pricing examples, and documents kept to the letter."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridspark.functions.scoring import age_multiplier, fantasy_points, price_tier
from gridspark.operators import valuation
from gridspark.plans import jobs
from gridspark.settings import DEFAULT_SETTINGS
from gridspark.sources.landed import load
from gridspark.sources.projections import ingest_projections, projection_quarantine


def _points(spark, position, stats):
    df = spark.createDataFrame([(position, stats)], "position string, stats map<string,string>")
    return df.select(fantasy_points(F.col("stats"), F.col("position")).alias("p")).first().p


def test_scoring_examples(spark):
    qb = {"pass_yd": "4000", "pass_td": "30", "pass_int": "10", "rush_yd": "300", "rush_td": "3", "fum_lost": "4"}
    assert _points(spark, "QB", qb) == 300.0
    rec = {"rec": "80", "rec_yd": "900", "rec_td": "6"}
    assert [_points(spark, p, rec) for p in ("TE", "WR", "QB")] == [206.0, 166.0, 126.0]
    assert _points(spark, "WR", {"pts_std": None, "rec": "4"}) == 2.0
    assert _points(spark, "WR", {"rec": "", "rec_yd": "x", "rec_td": None}) == 0.0


@pytest.mark.parametrize("total,expected", [(0.15, 0.1), (0.25, 0.2), (0.35, 0.3), (0.45, 0.5)])
def test_points_round_on_binary_value(spark, total, expected):
    assert _points(spark, "QB", {"pass_td": repr(total / 4)}) == round((total / 4) * 4.0, 1) == expected


def test_real_projection_needs_a_pts_key(spark):
    # Documents are made up for the test.
    docs = [("1", 2026, '{"pts_std": null, "rec": "4"}'), ("2", 2026, '{"ptsx": 1}'), ("3", 2026, "{}"),
            ("4", 2026, "[1, 2]"), ("1", 2026, '{"pts_std": null, "rec": "4"}')]
    df = spark.createDataFrame(docs, "sleeper_id string, season int, stats_json string")
    got = {r.sleeper_id: r.is_real for r in ingest_projections(df).collect()}
    assert got == {"1": True, "2": False, "3": False}


def test_age_bands(spark):
    ages = [23.0, 23.5, 33.0, 100.0, None]
    df = spark.createDataFrame([("RB", a) for a in ages], "position string, age double")
    got = [r.m for r in df.select(age_multiplier(F.col("position"), F.col("age")).alias("m")).collect()]
    assert got == [1.12, 1.05, 0.62, 1.0, 1.0]


def test_tiers(spark):
    prices = [50, 49, 30, 18, 8, 2, 1]
    df = spark.createDataFrame([(p,) for p in prices], "p long")
    got = [r.t.tier for r in df.select(price_tier(F.col("p")).alias("t")).collect()]
    assert got == ["TIER 1", "TIER 2", "TIER 2", "TIER 3", "TIER 4", "TIER 5", "TIER 6"]


def test_replacement_levels_examples(spark):
    small = replace(DEFAULT_SETTINGS, demand={"QB": 3, "RB": 6, "WR": 1, "TE": 1})
    df = spark.createDataFrame([("QB", v) for v in (9.0, 7.0, 7.0, 4.0)] + [("RB", v) for v in (9.0, 7.0, 7.0, 4.0)],
                               "position string, dyn_val double")
    got = {r.position: r.level for r in valuation.replacement_levels(df, small).collect()}
    assert got == {"QB": 7.0, "RB": 4.0, "WR": 0.0, "TE": 0.0}


def _price(spark, values, n, budget):
    settings = replace(DEFAULT_SETTINGS, top_n=n, budget=budget)
    rows = [(f"s{i}", i + 1, "WR", float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "sleeper_id string, rank long, position string, vor_adj double")
    return [r.auction_value for r in valuation.auction_pricing(df, settings).orderBy("rank").collect()]


@pytest.mark.parametrize("values,n,budget,expected", [
    ([1, 1, 1, 0], 3, 10, [4, 3, 3, 1]),
    ([1, 1, 0], 3, 10, [5, 4, 1]),
    ([1, 1, 0], 3, 8, [3, 4, 1]),
    ([3, 1], 300, 3000, [2324, 676]),
    ([0, 0, 0], 3, 10, [8, 1, 1]),
])
def test_pricing_examples(spark, values, n, budget, expected):
    assert _price(spark, values, n, budget) == expected


def test_board_labels(spark, sf001):
    board = jobs.auction_values(spark, sf001).collect()
    assert board and all(r.data_source == "Sleeper 2026 proj · VOR + SF premium" for r in board)
    assert len({r.created_at for r in board}) == 1
    priced = {r.rank: r for r in jobs.auction_pricing(spark, sf001).collect()}
    for r in board:
        assert r.ranking_note.startswith(f"{r.position}{priced[r.rank].pos_rank} · ")
        assert r.ranking_note.endswith(" proj pts")


def test_ranking_note_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [("s", "G", "N", 1, "WR", 5, 3, 100.5)],
        "sleeper_id string, gsis_id string, name string, rank long, position string, auction_value long, pos_rank int, proj_pts double",
    )
    r = valuation.auction_values(df, 2026).first()
    assert r.ranking_note == "WR3 · 100 proj pts" and r.tier == "TIER 5"


def test_no_projection_gives_empty_board(spark, sf001):
    board = jobs.auction_values(spark, sf001, season=1999)
    assert board.count() == 0
    assert board.columns == valuation.AUCTION_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_round_trips_every_landed_document(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {(r.sleeper_id, r.season): r.stats for r in jobs.ingest_projections(spark, base).collect()}
    expected = {}
    for r in load(spark, base, "season_projections").collect():
        doc = json.loads(r.stats_json, parse_float=str, parse_int=str)
        expected[(r.sleeper_id, r.season)] = {k: (None if v is None else str(v)) for k, v in doc.items()}
    assert got == expected


def test_numbers_keep_their_text_and_other_documents_are_set_apart(spark):
    # Documents are made up for the test.
    docs = {
        "1": '{"a": 1.50, "b":1e2, "c":":5", "d": "-1", "pts_x": -0.10}', "2": '{"a":1} tail', "3": "[1]", "4": '{"a":1', "5": "", "6": " {} ",
        "7": '{"a":1}{"b":2}', "8": '{"a": "}{"}', "9": "{'a': 1}", "10": '{"a": 01}',
    }
    df = spark.createDataFrame([(k, 2026, "regular", v, None) for k, v in docs.items()],
                               "sleeper_id string, season int, season_type string, stats_json string, fetched_at timestamp")
    kept = {r.sleeper_id: r.stats for r in ingest_projections(df).collect()}
    assert kept == {"1": {"a": "1.50", "b": "1e2", "c": ":5", "d": "-1", "pts_x": "-0.10"}, "6": {}, "8": {"a": "}{"}}
    apart = {r.sleeper_id: r.stats_json for r in projection_quarantine(df).collect()}
    assert apart == {k: v for k, v in docs.items() if k not in kept}
