"""Distributed ranking helpers against sorted Python lists."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gridspark.operators.ranking import competition_rank_desc, global_row_number, in_ordered_files


def test_global_row_number_across_many_buckets(spark):
    rnd = random.Random(5)
    rows = [(f"id{i:04d}", float(rnd.randint(0, 20)), rnd.choice(["QB", "RB", "WR"])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, v double, g string").repartition(7)
    out = global_row_number(df, [("v", False), ("id", True)], "rn", "g", "grn", partitions=20).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r.id for r in sorted(out, key=lambda r: r.rn)] == [r[0] for r in expected]
    seen = {}
    want = {}
    for r in expected:
        seen[r[2]] = seen.get(r[2], 0) + 1
        want[r[0]] = seen[r[2]]
    assert {r.id: r.grn for r in out} == want


def test_global_row_number_empty(spark):
    df = spark.createDataFrame([], "id string, v double")
    assert global_row_number(df, [("v", False), ("id", True)], "rn").count() == 0


def test_competition_rank_brute_force(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("ab"), rnd.choice([None, float("nan"), 1.0, 2.0, 2.0, 3.5])) for _ in range(300)]
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "i int, g string, v double")
    out = {r.i: (r.rk, r.n) for r in competition_rank_desc(df, ["g"], "v", "rk", "n").collect()}
    for i, (g, v) in enumerate(rows):
        valid = [x for gg, x in rows if gg == g and x is not None and x == x]
        if v is None or v != v:
            assert out[i][0] is None
        else:
            assert out[i] == (1 + sum(x > v for x in valid), len(valid))


def test_numbering_takes_the_same_plan_for_any_number_of_rows(spark):
    plan = lambda n: len(global_row_number(spark.range(n), [("id", False)], "rn")._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert plan(10) == plan(300_000)


@pytest.mark.parametrize("apart", [None, "s"])
def test_ordered_files(spark, scratch, apart):
    rows = [(random.Random(i).choice([1, 2, 2, 2, None]), i, float(i % 7)) for i in range(900)]
    df = spark.createDataFrame(rows, "s int, id int, v double")
    order = [("s", False), ("v", False), ("id", True)]
    path = f"{scratch}/ordered-{apart}"
    in_ordered_files(df, order, apart, rows_per_file=100).write.parquet(path)
    found = spark.read.parquet(path).select("s", "v", "id", F.input_file_name().alias("file")).collect()
    key = lambda r: (r[0] is None, -(r[0] or 0), -r[1], r[2])
    files = {}
    for r in found:
        files.setdefault(r.file, []).append(key(r))
    assert all(f == sorted(f) for f in files.values())
    in_turn = [k for f in sorted(files.values()) for k in f]
    assert in_turn == sorted(key((s, v, i)) for s, i, v in rows)
    if apart:
        assert len(files) >= 9 and all(len({k[:2] for k in f}) == 1 and len(f) <= 100 for f in files.values())


def test_ordered_files_of_an_empty_table(spark):
    assert in_ordered_files(spark.createDataFrame([], "s int"), [("s", True)], "s").count() == 0
