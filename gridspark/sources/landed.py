"""Scans of the landed feed tables.

Each feed lands as Parquet under one folder, one dataset per feed name. Scans
are lazy: filters on `season` and the columns an operator selects are pushed to
the Parquet reader by Catalyst, so a season scan reads only the row groups and
columns it needs.
"""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the cross-platform id map, used when it is read from its CSV copy.
ID_MAP_SCHEMA = (
    "mfl_id string, gsis_id string, sleeper_id string, espn_id string, yahoo_id string, "
    "pfr_id string, name string, merge_name string, position string, team string, "
    "birthdate date, db_season int"
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The whole landed table `name` (dimension scan)."""
    return spark.read.parquet(table_path(base_dir, name))


def in_seasons(df: DataFrame, seasons: int | Iterable[int] | None, column: str = "season") -> DataFrame:
    """Keep rows of the given season(s); `None` keeps every season, an empty list none.

    A literal IN list is pushed down to the Parquet scan (and prunes
    partitions when the data is laid out by season).
    """
    if seasons is None:
        return df
    if isinstance(seasons, int):
        return df.where(F.col(column) == seasons)
    wanted = sorted(set(seasons))
    return df.where(F.col(column).isin(wanted))


def load_id_map(spark: SparkSession, primary_path: str, fallback_csv_path: str | None = None) -> DataFrame:
    """Cross-platform id map, falling back to a landed CSV copy.

    The copy is used when the primary source is missing or damaged. The map has
    a row per player and service, so one pass over all its columns tells
    whether it can be read to the end.
    """
    try:
        df = spark.read.parquet(primary_path)
        df.write.format("noop").mode("overwrite").save()
        return df
    except (PySparkException, Py4JJavaError):
        if fallback_csv_path is None:
            raise
        return spark.read.csv(
            fallback_csv_path, schema=ID_MAP_SCHEMA, header=True, multiLine=True, escape='"',
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
