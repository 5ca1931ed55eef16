"""Publishing results as catalog tables.

A published table is an external Parquet table whose data lives in a
versioned folder under the namespace's location. Replacing it writes a new
version folder (Spark's commit protocol makes the folder complete or absent)
and then points the table at it with one `ALTER TABLE ... SET LOCATION`, a
single catalog update. Readers therefore see the old or the new table, never
a mix, and a run stopped part-way leaves the table on its previous version; a
rerun simply writes another version. Superseded version folders are left in
place for a retention job; this module never deletes data.

History tables are partitioned by season, and loading a season again swaps the
location of that season alone. Tables that small batches keep current are in
`gridspark.plans.merged`.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Partition column of tables stored by season, and the table property that keeps their column order (Spark puts partition columns last).
SEASON = "season"
_COLUMNS = "gridspark.columns"


def quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def fresh_namespace(spark: SparkSession, prefix: str) -> str:
    """Create and return a new, empty namespace named `prefix` plus a unique suffix."""
    name = f"{prefix}_{time.strftime('%Y%m%d%H%M%S')}_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, name)
    return name


def namespace_location(spark: SparkSession, namespace: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED `{namespace}`").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1].rstrip("/")
    raise ValueError(f"namespace {namespace} has no location")


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(namespace, table)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1].rstrip("/")
    raise ValueError(f"table {namespace}.{table} has no location")


def _seasons(spark: SparkSession, namespace: str, table: str) -> set[int | None]:
    """The partitions of a table stored by season."""
    values = (r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {qualified(namespace, table)}").collect())
    return {int(v) if v.lstrip("-").isdigit() else None for v in values}


def _partition(season: int | None) -> str:
    return f"PARTITION ({SEASON} = {'null' if season is None else season})"


def new_version_path(spark: SparkSession, namespace: str, table: str) -> str:
    return f"{namespace_location(spark, namespace)}/{table}/v-{time.time_ns()}-{uuid.uuid4().hex[:12]}"


def set_comment(spark: SparkSession, namespace: str, table: str, comment: str) -> None:
    spark.sql(f"COMMENT ON TABLE {qualified(namespace, table)} IS {quote(comment)}")


def table_comment(spark: SparkSession, namespace: str, table: str) -> str | None:
    for t in spark.catalog.listTables(namespace):
        if t.name == table:
            return t.description
    return None


def publish(
    df: DataFrame,
    namespace: str,
    table: str,
    comment: str | None = None,
) -> str:
    """Replace `namespace.table` with the rows of `df`, atomically for readers while its columns stay the same.

    Writes a new version folder, then swaps the table's location. Where the
    columns changed, the table is registered anew: for that moment readers find
    none, and a run stopped right there has to be repeated. The comment, when
    given, is set after every replace. Returns the version folder.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    path = new_version_path(spark, namespace, table)
    df.write.mode("errorifexists").parquet(path)
    name = qualified(namespace, table)
    if table_exists(spark, namespace, table):
        current = spark.table(name).schema
        written = spark.read.parquet(path).schema
        merged = any(c.isPartition for c in spark.catalog.listColumns(f"{namespace}.{table}"))
        if not merged and [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in written]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {quote(path)}")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            # A changed schema or a partitioned table cannot be swapped in place: re-register the external table.
            spark.sql(f"DROP TABLE {name}")
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quote(path)}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quote(path)}")
    if comment:
        set_comment(spark, namespace, table, comment)
    return path


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame | None:
    """The whole published table, or None when it does not exist."""
    if not table_exists(spark, namespace, table):
        return None
    return fresh_table(spark, namespace, table)


def fresh_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """The table as the catalog holds it now.

    Another session (a streaming query's, for instance) may have swapped the
    table's version; the session's cached relation is refreshed first. A table
    stored by season comes with its columns in the order of its rows.
    """
    spark.catalog.refreshTable(f"{namespace}.{table}")
    current = spark.table(qualified(namespace, table))
    kept = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(namespace, table)}").collect()}.get(_COLUMNS)
    return current.select(*kept.split(",")) if kept else current


def row_counts(spark: SparkSession, namespace: str, tables: Iterable[str] | None = None) -> DataFrame:
    """(table_name, row_count) read back from the catalog; every table of the namespace by default.

    One aggregate per table, unioned; an empty table shows 0. What stores the
    changes of a merged table is not a table of its own.
    """
    names = sorted(t.name for t in spark.catalog.listTables(namespace) if not t.name.endswith("__changes")) if tables is None else list(tables)
    parts = [
        spark.table(qualified(namespace, t)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), F.col("row_count").cast("long"))
        for t in names
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def probe_tables(spark: SparkSession, namespace: str, tables: Sequence[str]) -> DataFrame:
    """(table_name, present, row_count) for each name; absent tables report null counts."""
    parts = []
    for t in tables:
        if table_exists(spark, namespace, t):
            parts.append(
                spark.table(qualified(namespace, t)).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                .select(F.lit(t).alias("table_name"), F.lit(True).alias("present"), "row_count")
            )
        else:
            parts.append(spark.createDataFrame([(t, False, None)], "table_name string, present boolean, row_count bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _point_season(spark: SparkSession, name: str, season: int | None, path: str, present: bool) -> None:
    """Let a season of a partitioned table be what the version folder `path` holds of it."""
    folder = quote(f"{path}/{SEASON}={'__HIVE_DEFAULT_PARTITION__' if season is None else season}")
    change = f"{_partition(season)} SET LOCATION" if present else f"ADD {_partition(season)} LOCATION"
    spark.sql(f"ALTER TABLE {name} {change} {folder}")


def replace_seasons(df: DataFrame, namespace: str, table: str, seasons: Iterable[int]) -> None:
    """Make the rows of `df` all that a table stored by season holds for `seasons`.

    A season that `df` lacks is emptied; seasons not asked for keep their
    files. Every season changes at once for readers, one after the other, so a
    run that stopped part-way is completed by running it again.
    """
    spark, name, seasons = df.sparkSession, qualified(namespace, table), sorted(set(seasons))
    if not table_exists(spark, namespace, table):
        _create_by_season(spark, namespace, table, df.schema)
    path = new_version_path(spark, namespace, table)
    df.where(F.col(SEASON).isin(seasons)).hint("rebalance", SEASON).write.partitionBy(SEASON).parquet(path)
    written = {s for (s,) in spark.read.schema(df.schema).parquet(path).select(SEASON).distinct().collect()}
    present = _seasons(spark, namespace, table)
    for s in seasons:
        if s in written:
            _point_season(spark, name, s, path, s in present)
        elif s in present:
            spark.sql(f"ALTER TABLE {name} DROP {_partition(s)}")
    spark.sql(f"REFRESH TABLE {name}")


def _create_by_season(spark: SparkSession, namespace: str, table: str, schema: StructType) -> None:
    """Register an empty table partitioned by season."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(
        f"CREATE TABLE {qualified(namespace, table)} ({columns}) USING parquet PARTITIONED BY ({SEASON}) "
        f"LOCATION {quote(new_version_path(spark, namespace, table))} TBLPROPERTIES ('{_COLUMNS}' = '{','.join(schema.names)}')"
    )


def store_bucketed(df: DataFrame, namespace: str, table: str, by: Sequence[str], buckets: int) -> DataFrame:
    """Store `df` hashed and sorted by `by`: tables with equal buckets join and group on these columns without a shuffle.

    The rows are shuffled once, here, one file to a bucket.
    """
    ensure_namespace(df.sparkSession, namespace)
    df.repartition(buckets, *by).write.bucketBy(buckets, *by).sortBy(*by).saveAsTable(f"{namespace}.{table}", format="parquet")
    return df.sparkSession.table(qualified(namespace, table))
