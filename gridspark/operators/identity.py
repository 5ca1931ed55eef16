"""Player identity across sources.

Three id systems meet: the canonical gsis id, the reference-site pfr id
(snap counts) and the fantasy platform's sleeper id (directory and
projections). This module builds the name-matching lookup, resolves a
canonical id for every projected player, audits id collisions and groups all
known ids into connected identity clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.names import name_key
from gridspark.operators.components import connected_components
from gridspark.settings import SYNTHETIC_ID_OVERRIDES

ID_BRANCHES = ("own", "name_match", "override", "synthetic")


def name_keys(registry: DataFrame) -> DataFrame:
    """Normalised matching key for each distinct registry display name."""
    names = registry.where(F.col("display_name").isNotNull()).select("display_name").distinct()
    return names.select("display_name", name_key(F.col("display_name")).alias("name_key"))


NAME_KEYS_SQL = r"""
SELECT display_name,
  replace(replace(replace(replace(replace(replace(replace(
    regexp_replace(lower(display_name), '^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$', '', 'g'),
    '.', ''), '''', ''), '-', ' '), ' jr', ''), ' sr', ''), ' iii', ''), ' ii', '') AS name_key
FROM (SELECT DISTINCT display_name FROM player_registry WHERE display_name IS NOT NULL)
"""


def _keyed_registry(registry: DataFrame) -> DataFrame:
    return registry.where(
        F.col("gsis_id").isNotNull() & F.col("display_name").isNotNull() & F.col("position").isNotNull()
    ).select(name_key(F.col("display_name")).alias("name_key"), "position", "gsis_id")


def name_match_lookup(registry: DataFrame) -> DataFrame:
    """One canonical id per (name key, position): the lowest gsis_id, from every registry row."""
    return _keyed_registry(registry).groupBy("name_key", "position").agg(F.min("gsis_id").alias("gsis_id"))


def _name_key_sql(col: str) -> str:
    return (
        "replace(replace(replace(replace(replace(replace(replace("
        f"regexp_replace(lower({col}), '^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$', '', 'g'), "
        "'.', ''), '''', ''), '-', ' '), ' jr', ''), ' sr', ''), ' iii', ''), ' ii', '')"
    )


NAME_MATCH_LOOKUP_SQL = f"""
SELECT {_name_key_sql('display_name')} AS name_key, position, min(gsis_id) AS gsis_id
FROM player_registry
WHERE gsis_id IS NOT NULL AND display_name IS NOT NULL AND position IS NOT NULL
GROUP BY 1, 2
"""


def registry_name_collisions(registry: DataFrame) -> DataFrame:
    """Name keys and positions shared by two or more canonical players, and the id matching picks."""
    return (
        _keyed_registry(registry)
        .groupBy("name_key", "position")
        .agg(F.count_distinct("gsis_id").alias("players"), F.min("gsis_id").alias("chosen_gsis_id"))
        .where(F.col("players") >= 2)
    )


REGISTRY_NAME_COLLISIONS_SQL = f"""
SELECT {_name_key_sql('display_name')} AS name_key, position, count(DISTINCT gsis_id) AS players,
       min(gsis_id) AS chosen_gsis_id
FROM player_registry
WHERE gsis_id IS NOT NULL AND display_name IS NOT NULL AND position IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT gsis_id) >= 2
"""


def duplicate_pfr_ids(registry: DataFrame) -> DataFrame:
    """Reference-site ids carried by two or more canonical players, and the one the crosswalk keeps."""
    return (
        registry.where(F.col("gsis_id").isNotNull() & F.col("pfr_id").isNotNull())
        .groupBy("pfr_id")
        .agg(F.count_distinct("gsis_id").alias("gsis_ids"), F.min("gsis_id").alias("kept_gsis_id"))
        .where(F.col("gsis_ids") >= 2)
    )


DUPLICATE_PFR_IDS_SQL = """
SELECT pfr_id, count(DISTINCT gsis_id) AS gsis_ids, min(gsis_id) AS kept_gsis_id
FROM player_registry WHERE gsis_id IS NOT NULL AND pfr_id IS NOT NULL
GROUP BY pfr_id HAVING count(DISTINCT gsis_id) >= 2
"""


def platform_id_fanout(id_map: DataFrame) -> DataFrame:
    """Canonical ids carried by two or more id-map records (they multiply enriched rows)."""
    return (
        id_map.where(F.col("gsis_id").isNotNull())
        .groupBy("gsis_id")
        .agg(F.count(F.lit(1)).alias("id_rows"), F.count_distinct("sleeper_id").alias("sleeper_ids"))
        .where(F.col("id_rows") >= 2)
    )


PLATFORM_ID_FANOUT_SQL = """
SELECT gsis_id, count(*) AS id_rows, count(DISTINCT sleeper_id) AS sleeper_ids
FROM platform_ids WHERE gsis_id IS NOT NULL GROUP BY gsis_id HAVING count(*) >= 2
"""


def resolve_ids(
    projected: DataFrame,
    registry: DataFrame,
    overrides: dict[str, str] | None = None,
    with_branch: bool = False,
) -> DataFrame:
    """Give every projected player a canonical id, keeping every row.

    The first that applies: the directory's own gsis_id when non-null (even
    empty text); the name-match lookup for (name key, position) when found and
    non-empty; the override for the exact raw name (position ignored);
    otherwise 'SL_' + sleeper_id. A null name never matches. The lookup is
    unique per key, so the left join cannot multiply rows.
    """
    overrides = SYNTHETIC_ID_OVERRIDES if overrides is None else overrides
    lookup = name_match_lookup(registry).select(
        F.col("name_key").alias("__name_key"), F.col("position").alias("__position"), F.col("gsis_id").alias("__match")
    )
    keyed = projected.withColumn("__key", name_key(F.col("name")))
    joined = keyed.join(
        lookup, (keyed["__key"] == lookup["__name_key"]) & (keyed["position"] == lookup["__position"]), "left"
    )
    match = F.nullif(F.col("__match"), F.lit(""))
    if overrides:
        pairs = []
        for raw_name, synthetic in overrides.items():
            pairs += [F.lit(raw_name), F.lit(synthetic)]
        override = F.try_element_at(F.create_map(*pairs), F.col("name"))
    else:
        override = F.lit(None).cast("string")
    synthetic = F.concat(F.lit("SL_"), F.col("sleeper_id"))
    branch = (
        F.when(F.col("gsis_id").isNotNull(), F.lit("own"))
        .when(match.isNotNull(), F.lit("name_match"))
        .when(override.isNotNull(), F.lit("override"))
        .otherwise(F.lit("synthetic"))
    )
    resolved = joined.select(
        *[F.coalesce(F.col("gsis_id"), match, override, synthetic).alias("gsis_id") if c == "gsis_id" else F.col(c)
          for c in projected.columns],
        branch.alias("id_branch"),
    )
    return resolved if with_branch else resolved.drop("id_branch")


def id_resolution_breakdown(resolved_with_branch: DataFrame) -> DataFrame:
    """Players per id-resolution branch, always all four branches (0 when unused)."""
    spark = resolved_with_branch.sparkSession
    branches = spark.createDataFrame([(b, i) for i, b in enumerate(ID_BRANCHES)], "branch string, ord int")
    counts = resolved_with_branch.groupBy(F.col("id_branch").alias("branch")).agg(F.count(F.lit(1)).alias("players"))
    # The branch list is the four fixed names above, so broadcasting it is bounded.
    return (
        counts.join(F.broadcast(branches), "branch", "right")
        .select("branch", F.coalesce(F.col("players"), F.lit(0)).cast("long").alias("players"))
    )


def resolved_id_audit(resolved_with_branch: DataFrame, id_map: DataFrame) -> DataFrame:
    """Each projected player's resolved id against what the cross-platform id map says of the same fantasy id.

    `status`: 'unmapped' or 'ambiguous' where the map has no id or several;
    'agrees'; 'replaceable' where the map's id can take the place of a made-up
    or empty one; 'conflict' where two real ids differ.
    """
    # Smallest and largest id tell one from several, and merge before the shuffle however often map rows repeat.
    mapped = id_map.where(F.col("gsis_id") != "").groupBy("sleeper_id").agg(F.min("gsis_id").alias("__low"), F.max("gsis_id").alias("__high"))
    status = (
        F.when(F.col("__low").isNull(), "unmapped").when(F.col("__low") != F.col("__high"), "ambiguous")
        .when(F.col("__low") == F.col("gsis_id"), "agrees")
        .when(F.col("id_branch").isin("override", "synthetic") | (F.col("gsis_id") == ""), "replaceable").otherwise("conflict")
    )
    return resolved_with_branch.join(mapped, "sleeper_id", "left").select(
        "sleeper_id", "name", "position", "gsis_id", F.col("id_branch").alias("branch"),
        F.when(F.col("__low") == F.col("__high"), F.col("__low")).alias("map_gsis_id"), status.alias("status"),
    )


def _without_one(text: F.Column) -> F.Column:
    """The texts that remain when one character is left out of `text`."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(keys: DataFrame, name: str) -> DataFrame:
    """(`name`, part): hashes of each distinct key and of what remains of it without one or two characters."""
    once = F.array_distinct(_without_one(F.col("name_key")))
    twice = F.flatten(F.transform(F.col("__once"), _without_one))
    parts = F.array_distinct(F.transform(F.concat(F.array("name_key"), F.col("__once"), twice), lambda t: F.xxhash64(t)))
    return keys.select("name_key").distinct().withColumn("__once", once).select(F.col("name_key").alias(name), F.explode(parts).alias("part"))


def near_name_candidates(resolved_with_branch: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry players whose name key is at most two edits from that of a projected player with a synthetic id.

    Two texts within two edits become equal when up to two characters are left
    out of each, so candidates meet in an equality join on such remainders, and
    only they are measured. `same_position` tells whether any registry row of
    the candidate has the projected position.
    """
    wanted = resolved_with_branch.where(F.col("id_branch") == "synthetic").select(
        "sleeper_id", "name", "position", name_key(F.col("name")).alias("name_key")
    ).where(F.col("name_key") != "")
    known = registry.where(F.col("gsis_id").isNotNull() & F.col("display_name").isNotNull()).select(
        F.col("gsis_id").alias("candidate"), "display_name", name_key(F.col("display_name")).alias("name_key")
    )
    near = (
        _shortened(wanted, "name_key").join(_shortened(known, "near_key"), "part").select("name_key", "near_key").distinct()
        .withColumn("distance", F.levenshtein("name_key", "near_key")).where(F.col("distance") <= 2)
    )
    best = (
        wanted.join(near, "name_key").join(known.withColumnRenamed("name_key", "near_key"), "near_key")
        .groupBy("sleeper_id", "candidate", "name", "position").agg(F.min(F.struct("distance", "display_name")).alias("best"))
    )
    played = registry.groupBy(F.col("gsis_id").alias("candidate")).agg(F.collect_set("position").alias("positions"))
    return best.join(played, "candidate").select(
        "sleeper_id", F.col("candidate").alias("gsis_id"), "name", F.col("best.display_name").alias("candidate_name"), "best.distance",
        F.array_contains("positions", F.col("position")).alias("same_position"),
    )


# ---------------------------------------------------------------- identity clusters

_ID_TYPES = ("gsis", "pfr", "sleeper", "espn", "yahoo")


def _node(id_type: str, col: str) -> F.Column:
    value = F.col(col)
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(f"{id_type}:"), value))


def identity_links(registry: DataFrame, id_map: DataFrame, directory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the identity graph.

    Nodes are typed ids 'type:value'; each source row links the ids it
    carries. A row's ids are linked as a star around its first present id,
    which connects them exactly as linking every pair would, with one edge per
    id instead of one per pair.
    """
    rows = [
        registry.select(_node("gsis", "gsis_id").alias("a"), _node("pfr", "pfr_id").alias("b")),
        id_map.select(*[_node(t, f"{t}_id").alias(n) for t, n in zip(_ID_TYPES, "abcde")]),
        directory.select(_node("sleeper", "sleeper_id").alias("a"), _node("gsis", "gsis_id").alias("b")),
    ]
    nodes = None
    edges = None
    for r in rows:
        cols = [F.col(c) for c in r.columns]
        ids = F.filter(F.array(*cols), lambda x: x.isNotNull())
        star = r.select(ids.alias("ids")).where(F.size("ids") > 0)
        n = star.select(F.explode("ids").alias("node"))
        e = star.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst")).where(F.col("src") != F.col("dst"))
        nodes = n if nodes is None else nodes.unionByName(n)
        edges = e if edges is None else edges.unionByName(e)
    return nodes.distinct(), edges.distinct()


def player_identity_clusters(registry: DataFrame, id_map: DataFrame, directory: DataFrame) -> DataFrame:
    """Every typed id with its cluster (smallest typed id of its component) and cluster size."""
    nodes, edges = identity_links(registry, id_map, directory)
    linked = connected_components(edges).withColumnRenamed("node", "linked")
    labels = nodes.join(linked, nodes["node"] == linked["linked"], "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = labels.groupBy(F.col("label").alias("cluster_id")).agg(F.count(F.lit(1)).alias("cluster_size"))
    parts = F.split(F.col("node"), ":", 2)
    return labels.join(sizes, labels["label"] == sizes["cluster_id"]).select(
        parts[0].alias("id_type"), parts[1].alias("id_value"), "cluster_id", "cluster_size"
    )
