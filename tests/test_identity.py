"""Name keys, lookup, id resolution and identity clusters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridspark.functions.names import display_name, name_key
from gridspark.operators import identity
from gridspark.operators.components import connected_components
from gridspark.plans import jobs
from gridspark.sources.landed import load
from oracle import assert_same_rows

CASES = [
    ("name_keys", identity.NAME_KEYS_SQL),
    ("name_match_lookup", identity.NAME_MATCH_LOOKUP_SQL),
    ("registry_name_collisions", identity.REGISTRY_NAME_COLLISIONS_SQL),
    ("duplicate_pfr_ids", identity.DUPLICATE_PFR_IDS_SQL),
    ("platform_id_fanout", identity.PLATFORM_ID_FANOUT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sql, folder):
    base = f"{data_dir}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, sql)


def test_name_key_examples(spark):
    # Player names here and below are made up for the test.
    expected = {
        "A.J. O'Neil-Smith Jr.": "aj oneil smith", "Cy Lee III": "cy lee", "Cy Lee II": "cy lee", "Cy Lee IV": "cy lee iv", "Bo Sroka": "booka",
        "\tÉmile  D’Arcy ": "émile  d’arcy", "Al-Jr. Sr.": "al", " .' ": "", None: None,
    }
    names = list(expected)
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(name_key(F.col("n")).alias("k")).collect()]
    assert got == list(expected.values())


def test_display_name_skips_null_parts(spark):
    df = spark.createDataFrame([(None, "Lee"), ("Ann ", None), (None, None)], "f string, l string")
    got = [r.n for r in df.select(display_name(F.col("f"), F.col("l")).alias("n")).collect()]
    assert got == ["Lee", "Ann", ""]


def test_four_resolution_branches(spark):
    # Made-up players; "Orrin Vandermeer" is the name the default override map carries.
    projected = spark.createDataFrame([
        ("1", "OWN", "Any Name", "WR"),
        ("2", None, "Cy Lee Jr.", "WR"),
        ("3", None, "Orrin Vandermeer", "QB"),
        ("77", None, "Nobody Known", "TE"),
        ("5", "", "Cy Lee", "WR"),
        ("6", None, None, "WR"),
    ], "sleeper_id string, gsis_id string, name string, position string")
    registry = spark.createDataFrame([
        ("G9", "Cy Lee", "WR"), ("G2", "Cy Lee", "WR"), ("G3", "Orrin Vandermeer", "RB"),
    ], "gsis_id string, display_name string, position string")
    out = {r.sleeper_id: (r.gsis_id, r.id_branch) for r in identity.resolve_ids(projected, registry, with_branch=True).collect()}
    assert out == {
        "1": ("OWN", "own"), "2": ("G2", "name_match"), "3": ("VANDERMEER_2026", "override"),
        "77": ("SL_77", "synthetic"), "5": ("", "own"), "6": ("SL_6", "synthetic"),
    }


def test_breakdown_has_four_rows_summing_to_projection_rows(spark, sf001):
    rows = {r.branch: r.players for r in jobs.id_resolution_breakdown(spark, sf001).collect()}
    assert set(rows) == {"own", "name_match", "override", "synthetic"}
    assert sum(rows.values()) == jobs.projection_table(spark, sf001).count()
    assert rows["override"] >= 1


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_clusters_follow_long_chains(spark):
    # A chain gsis:G0 - pfr:P0 - gsis:G1 - pfr:P1 ... linked only through alternating sources.
    n = 40
    registry = spark.createDataFrame([(f"G{i:02d}", f"P{i:02d}") for i in range(n)], "gsis_id string, pfr_id string")
    id_map = spark.createDataFrame(
        [(f"G{i + 1:02d}", f"P{i:02d}", None, None, None) for i in range(n - 1)],
        "gsis_id string, pfr_id string, sleeper_id string, espn_id string, yahoo_id string",
    )
    directory = spark.createDataFrame([("S1", "G05"), ("S2", ""), ("", "G99")], "sleeper_id string, gsis_id string")
    out = {(r.id_type, r.id_value): (r.cluster_id, r.cluster_size)
           for r in identity.player_identity_clusters(registry, id_map, directory).collect()}
    assert out[("gsis", "G39")] == ("gsis:G00", 2 * n + 1)
    assert out[("sleeper", "S1")] == ("gsis:G00", 2 * n + 1)
    assert out[("sleeper", "S2")] == ("sleeper:S2", 1)
    assert out[("gsis", "G99")] == ("gsis:G99", 1)
    assert ("sleeper", "") not in out


def test_chain_with_its_smallest_id_at_the_far_end(spark):
    n = 500
    edges = [(f"{n - i:04d}", f"{n - i - 1:04d}") for i in range(n)] + [("x", "x"), ("a", None)]
    found = connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: r.label for r in found} == {f"{i:04d}": "0000" for i in range(n + 1)} | {"x": "x"}


def test_clusters_match_union_find_on_landed_tables(spark, odd):
    reg = load(spark, odd, "player_registry")
    ids = load(spark, odd, "platform_ids")
    directory = load(spark, odd, "fantasy_directory")
    out = {(r.id_type, r.id_value): (r.cluster_id, r.cluster_size)
           for r in identity.player_identity_clusters(reg, ids, directory).collect()}

    def node(t, v):
        return f"{t}:{v}" if v not in (None, "") else None

    nodes, pairs = set(), []
    rows = [[node("gsis", r.gsis_id), node("pfr", r.pfr_id)] for r in reg.collect()]
    rows += [[node(t, getattr(r, f"{t}_id")) for t in ("gsis", "pfr", "sleeper", "espn", "yahoo")] for r in ids.collect()]
    rows += [[node("sleeper", r.sleeper_id), node("gsis", r.gsis_id)] for r in directory.collect()]
    for ids_in_row in rows:
        present = [x for x in ids_in_row if x]
        nodes.update(present)
        pairs += [(present[0], x) for x in present[1:]]
    expected = _union_find(pairs, nodes)
    assert len(out) == len(expected)
    for n, (cid, size) in expected.items():
        t, v = n.split(":", 1)
        assert out[(t, v)] == (cid, size)


def test_audit_tells_conflicts_from_replaceable_ids(spark):
    resolved = spark.createDataFrame(
        [("1", "A", "WR", "g1", "own"), ("2", "B", "WR", "g2", "name_match"), ("3", "C", "WR", "SL_3", "synthetic"),
         ("4", "D", "WR", "", "own"), ("5", "E", "WR", "g5", "own"), ("6", "F", "WR", "g6", "own")],
        "sleeper_id string, name string, position string, gsis_id string, id_branch string")
    id_map = spark.createDataFrame(
        [("1", "g1"), ("1", "g1"), ("1", ""), ("2", "g9"), ("3", "g3"), ("4", "g4"), ("5", "g5"), ("5", "g7"), ("6", None), (None, "g6")],
        "sleeper_id string, gsis_id string")
    found = {r.sleeper_id: (r.map_gsis_id, r.status) for r in identity.resolved_id_audit(resolved, id_map).collect()}
    assert found == {"1": ("g1", "agrees"), "2": ("g9", "conflict"), "3": ("g3", "replaceable"),
                     "4": ("g4", "replaceable"), "5": (None, "ambiguous"), "6": (None, "unmapped")}


def test_near_names_match_a_comparison_of_all_names(spark):
    """Invented names with edits at either end, accents, repeats and very short keys."""
    names = ["Bo Sarn", "Bo Sarne", "Bo Tarn", "oB Sarn", "Bó Sárn", "Bó Sárm", "B", "", "Xy", "Bo  Sarn", "BO SARN", "Sarn Bo", "Bo Sarnett", "Q" * 60, "Q" * 58]
    registry = spark.createDataFrame([(f"g{i % 13}", n, "WR" if i % 2 else None) for i, n in enumerate(names)] + [("g0", None, "WR"), (None, "Bo Sarn", "WR")],
                                     "gsis_id string, display_name string, position string")
    wanted = spark.createDataFrame([(str(i), n, "WR", "synthetic") for i, n in enumerate(names)] + [("own", "Bo Sarn", "WR", "own")],
                                   "sleeper_id string, name string, position string, id_branch string")
    key = lambda column: F.lower(F.trim(column))  # these names hold nothing else that a key leaves out
    pairs = wanted.where("id_branch = 'synthetic' AND name <> ''").crossJoin(registry.where("gsis_id IS NOT NULL").withColumnRenamed("position", "p"))
    expected = pairs.withColumn("d", F.levenshtein(key("name"), key("display_name"))).groupBy("sleeper_id", "gsis_id", "name").agg(
        F.min(F.struct("d", "display_name")).alias("best"), F.coalesce(F.bool_or(F.col("p") == "WR"), F.lit(False)).alias("same")
    )
    best = pairs.withColumn("d", F.levenshtein(key("name"), key("display_name"))).where("d <= 2").groupBy("sleeper_id", "gsis_id", "name").agg(
        F.min(F.struct("d", "display_name")).alias("best"))
    expected = best.join(expected.select("sleeper_id", "gsis_id", "same"), ["sleeper_id", "gsis_id"]).select(
        "sleeper_id", "gsis_id", "name", "best.display_name", "best.d", "same")
    found = identity.near_name_candidates(wanted, registry)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert found.count() > 20
