"""Tables that small batches keep current: changes are appended, merged when read, and compacted now and then.

A merged table is a view over `<table>__changes`, which is partitioned by
season, level and batch. A batch adds one partition for each season that it
touches, all in one catalog update, and rewrites nothing. The view tells which
of the changes count: usually, for each key, the row of the greatest version.

Eight partitions of a level are merged into one of the next, so a row is
written again once for each eightfold of what came after it, not once for each
batch. The merged partition is added before the eight are taken out; a reader
in between, or a run that stopped there, finds rows twice, which changes
nothing, because merging picks one of them again.

Catalog and folders record which batches a season has, so replaying a batch
after a restart adds only what was missing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridspark.plans.catalog import SEASON, ensure_namespace, new_version_path, qualified, quote, table_exists

CHANGES = "__changes"
#: Partitions of one level that are merged into one of the next.
FAN_IN = 8

#: (columns, changes) -> SQL for the rows that count among `changes`, a table or subquery with `columns` and `batch`.
Rows = Callable[[Sequence[str], str], str]


class Part(NamedTuple):
    season: int | None
    level: int
    batch: int

    def spec(self) -> str:
        return f"PARTITION ({SEASON} = {'null' if self.season is None else self.season}, level = {self.level}, batch = {self.batch})"


def names(columns: Sequence[str]) -> str:
    return ", ".join(f"`{c}`" for c in columns)


def every_row(columns: Sequence[str], changes: str) -> str:
    return f"SELECT {names(columns)} FROM {changes}"


def newest_by(key: Sequence[str], version: str = "batch") -> Rows:
    """For each key the row with the greatest `version`, whole; by default that of the latest batch. A null key is one key."""

    def rows(columns: Sequence[str], changes: str) -> str:
        # One aggregate for each column, so that a reader of few columns scans few.
        chosen = [f"`{c}`" if c in key else f"max_by(`{c}`, `{version}`) AS `{c}`" for c in columns]
        return f"SELECT {', '.join(chosen)} FROM {changes} GROUP BY {names(key)}"

    rows.key = key
    return rows


def parts(spark: SparkSession, namespace: str, table: str) -> list[Part]:
    """The partitions that hold the changes of a merged table."""
    found = []
    for (spec,) in spark.sql(f"SHOW PARTITIONS {qualified(namespace, table + CHANGES)}").collect():
        season, level, batch = (value.partition("=")[2] for value in spec.split("/"))
        found.append(Part(int(season) if season.lstrip("-").isdigit() else None, int(level), int(batch)))
    return found


def _add(spark: SparkSession, namespace: str, table: str, path: str, added: Sequence[Part]) -> None:
    """Let partitions be what the version folder `path` holds of their seasons, all at once."""
    folder = lambda season: f"{path}/{SEASON}={'__HIVE_DEFAULT_PARTITION__' if season is None else season}"
    located = " ".join(f"{part.spec()} LOCATION {quote(folder(part.season))}" for part in added)
    spark.sql(f"ALTER TABLE {qualified(namespace, table + CHANGES)} ADD IF NOT EXISTS {located}")


def create(spark: SparkSession, schema: StructType, namespace: str, table: str, rows: Rows) -> None:
    """Make an empty merged table, unless there is one."""
    changes = qualified(namespace, table + CHANGES)
    ensure_namespace(spark, namespace)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {changes} ({columns}, level int, batch bigint) USING parquet PARTITIONED BY ({SEASON}, level, batch) "
        f"LOCATION {quote(new_version_path(spark, namespace, table + CHANGES))}"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified(namespace, table)} AS {rows(schema.names, changes)}")


def add_batch(batch: DataFrame, namespace: str, table: str, rows: Rows, batch_id: int | None = None) -> bool:
    """Add a batch to a merged table, which `rows` defines when the first batch creates it.

    Rows of one key must share their season. A season that has this batch or a
    later one is left alone. Without a number, a batch counts as the next one.
    Returns whether the table changed.
    """
    spark = batch.sparkSession
    if not table_exists(spark, namespace, table):
        create(spark, batch.schema, namespace, table, rows)
    latest = defaultdict(lambda: -1)
    for part in parts(spark, namespace, table):
        latest[part.season] = max(latest[part.season], part.batch)
    number = max(latest.values(), default=-1) + 1 if batch_id is None else batch_id
    path = new_version_path(spark, namespace, table + CHANGES)
    # Rows of a season go to few files; adaptive execution splits the seasons that are large.
    batch.hint("rebalance", SEASON).write.partitionBy(SEASON).parquet(path)
    written = [s for (s,) in spark.read.schema(batch.schema).parquet(path).select(SEASON).distinct().collect()]
    due = [Part(s, 0, number) for s in written if latest[s] < number]
    if due:
        _add(spark, namespace, table, path, due)
    if hasattr(rows, "key"):  # rows without a key cannot be told from copies, so their partitions stay as they came
        compact(spark, namespace, table, rows, {part.season for part in due})
    return bool(due)


def compact(spark: SparkSession, namespace: str, table: str, rows: Rows, seasons: set[int | None]) -> None:
    """Merge partitions of these seasons wherever a level has FAN_IN of them."""
    changes = qualified(namespace, table + CHANGES)
    columns = [c for c in spark.table(changes).columns if c not in ("level", "batch")]
    level = 0
    while True:
        full = defaultdict(list)
        for part in parts(spark, namespace, table):
            if part.level == level and part.season in seasons:
                full[part.season].append(part)
        full = {season: held for season, held in full.items() if len(held) >= FAN_IN}
        if not full:
            return
        path = new_version_path(spark, namespace, table + CHANGES)
        touched = " OR ".join(f"{SEASON} <=> {'null' if s is None else s}" for s in full)
        merged = spark.sql(rows(columns, f"(SELECT * FROM {changes} WHERE level = {level} AND ({touched}))"))
        merged.hint("rebalance", SEASON).write.partitionBy(SEASON).parquet(path)
        _add(spark, namespace, table, path, [Part(season, level + 1, max(held).batch) for season, held in full.items()])
        gone = ", ".join(part.spec() for held in full.values() for part in held)
        spark.sql(f"ALTER TABLE {changes} DROP IF EXISTS {gone}")
        level += 1


def empty(spark: SparkSession, namespace: str, table: str) -> None:
    """Take all changes out of a merged table, if there is one; their files stay."""
    if table_exists(spark, namespace, table) and (held := parts(spark, namespace, table)):
        spark.sql(f"ALTER TABLE {qualified(namespace, table + CHANGES)} DROP {', '.join(part.spec() for part in held)}")
