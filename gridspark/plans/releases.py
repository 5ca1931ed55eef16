"""Tables that readers see change together.

The tables of a namespace are views over `<namespace>_releases`, where each has
one partition for each release. Which release counts is the greatest partition
of the table `released` there. A new release is written and registered in full
before that partition is added, so a single catalog update switches every table,
and a run that stops before leaves readers on all the old ones.

A release may bring some of the tables only; the others are carried over by
pointing the new release at the files that they have.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.plans.catalog import ensure_namespace, new_version_path, qualified, quote, table_exists

STORE, RELEASED = "_releases", "released"


def current_release(spark: SparkSession, namespace: str) -> int | None:
    if not table_exists(spark, namespace + STORE, RELEASED):
        return None
    return spark.table(qualified(namespace + STORE, RELEASED)).agg(F.max("release")).first()[0]


def read_together(spark: SparkSession, namespace: str, tables: list[str]) -> dict[str, DataFrame]:
    """The named tables as one and the same release has them, also while the next one is being switched to.

    A release stays readable until the second one after it.
    """
    release = current_release(spark, namespace)
    stored = {t: spark.table(qualified(namespace + STORE, t)) for t in tables}
    return {t: df.where(F.col("release") == release).select(*spark.table(qualified(namespace, t)).columns) for t, df in stored.items()}


def _location(spark: SparkSession, table: str, release: int) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION (release = {release})").collect()
    return next(r[1] for r in rows if r[0] == "Location")  # the partition's comes before the table's


def _register(spark: SparkSession, store: str, table: str, df: DataFrame) -> None:
    """Make room for the columns of `df`; earlier releases read as null in new ones."""
    name, typed = qualified(store, table), [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    if not table_exists(spark, store, table):
        spark.sql(
            f"CREATE TABLE {name} ({', '.join(typed)}, release bigint) USING parquet PARTITIONED BY (release) "
            f"LOCATION {quote(new_version_path(spark, store, table))}"
        )
        return
    held = {f.name: f.dataType for f in spark.table(name).schema}
    if changed := [f.name for f in df.schema if held.get(f.name, f.dataType) != f.dataType]:
        raise ValueError(f"{table} has columns of another type: {', '.join(changed)}")
    if new := [column for f, column in zip(df.schema, typed) if f.name not in held]:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")


def publish_together(tables: dict[str, DataFrame], namespace: str, comments: dict[str, str] | None = None) -> int:
    """Replace the named tables whole, at one moment for readers. Returns the number of the release.

    Comments belong to the views and stay with them. A table whose columns
    change shows them right after the switch.
    """
    spark = next(iter(tables.values())).sparkSession
    store, release = namespace + STORE, time.time_ns()
    ensure_namespace(spark, namespace)
    ensure_namespace(spark, store)
    before = current_release(spark, namespace)
    located = {}
    for table, df in tables.items():
        located[table] = new_version_path(spark, store, table)
        df.write.parquet(located[table])
    others = {t.name for t in spark.catalog.listTables(store)} - {*tables, RELEASED} if before else set()
    located |= {table: _location(spark, qualified(store, table), before) for table in others}

    for table, df in tables.items():
        _register(spark, store, table, df)
    for table, path in located.items():
        spark.sql(f"ALTER TABLE {qualified(store, table)} ADD PARTITION (release = {release}) LOCATION {quote(path)}")
    views = {}
    for table, df in tables.items():
        comment = (comments or {}).get(table)
        views[table] = (
            f"VIEW {qualified(namespace, table)} {f'COMMENT {quote(comment)} ' if comment else ''}AS "
            f"SELECT {', '.join(f'`{c}`' for c in df.columns)} FROM {qualified(store, table)} "
            f"WHERE release = (SELECT max(release) FROM {qualified(store, RELEASED)})"
        )
    _switch(spark, store, release, {t: v for t, v in views.items() if not table_exists(spark, namespace, t)})
    for table, view in views.items():
        if spark.table(qualified(namespace, table)).columns != tables[table].columns:
            spark.sql(f"CREATE OR REPLACE {view}")
    _forget(spark, store, {before, release})
    return release


def _switch(spark: SparkSession, store: str, release: int, new_views: dict[str, str]) -> None:
    name, path = qualified(store, RELEASED), new_version_path(spark, store, RELEASED)
    spark.range(1).coalesce(1).write.parquet(path)  # a partition needs a row to be counted
    if not table_exists(spark, store, RELEASED):
        spark.sql(f"CREATE TABLE {name} (id bigint, release bigint) USING parquet PARTITIONED BY (release) LOCATION {quote(path + '-none')}")
    for view in new_views.values():
        spark.sql(f"CREATE {view}")
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (release = {release}) LOCATION {quote(path)}")


def _forget(spark: SparkSession, store: str, kept: set[int | None]) -> None:
    """Take all releases but these out of the catalog, those of stopped runs included; their files stay."""
    for table in spark.catalog.listTables(store):
        name = qualified(store, table.name)
        held = (int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
        if gone := [f"PARTITION (release = {r})" for r in held if r not in kept]:
            spark.sql(f"ALTER TABLE {name} DROP {', '.join(gone)}")
