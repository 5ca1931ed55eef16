"""Distributed ranking primitives.

A window partitioned by a coarse key (one season-week-position, one
position, or the whole table) sends every row of that key to one task. The
helpers here rank without that:

* `competition_rank_desc` ranks within groups through a histogram of the
  distinct values per group (partially aggregated on the map side), numbers
  only those distinct values and joins the rank back on (group, value). The
  per-group window sees one row per distinct value, not one per input row.
* `global_row_number` numbers a whole table 1..n in a total order: Spark
  partitions it by ranges of the order, rows are numbered within each partition
  and the sizes of the partitions before are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridspark.session import Staging

_VALUE = "__rank_value"
_COUNT = "__rank_count"
_BUCKET = "__rank_bucket"
_OFFSET = "__rank_offset"


def is_valid_number(col: Column) -> Column:
    """Non-null and not NaN."""
    return col.isNotNull() & ~F.isnan(col)


def competition_rank_desc(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add `rank_col` = 1 + number of rows of the group with a strictly greater value.

    Ties share a rank and the next rank skips (1, 1, 3). Rows whose value is
    null or NaN get a null rank and are not counted for other rows. Group
    columns are expected to be non-null. When `count_col` is given it receives
    the number of ranked (valid) rows in the group.
    """
    keyed = df.withColumn(_VALUE, F.when(is_valid_number(F.col(value_col)), F.col(value_col)))
    hist = (
        keyed.where(F.col(_VALUE).isNotNull())
        .groupBy(*group_cols, _VALUE)
        .agg(F.count(F.lit(1)).alias(_COUNT))
    )
    above = Window.partitionBy(*group_cols).orderBy(F.col(_VALUE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.withColumn(rank_col, (F.coalesce(F.sum(_COUNT).over(above), F.lit(0)) + 1).cast("int"))
    keep = [*group_cols, _VALUE, rank_col]
    if count_col is not None:
        whole = Window.partitionBy(*group_cols)
        ranks = ranks.withColumn(count_col, F.sum(_COUNT).over(whole))
        keep.append(count_col)
    return keyed.join(ranks.select(*keep), [*group_cols, _VALUE], "left").drop(_VALUE)


def sort_columns(order: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort expressions of (column name, ascending) pairs."""
    return [F.asc(name) if ascending else F.desc(name) for name, ascending in order]


def global_row_number(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    rank_col: str,
    group_col: str | None = None,
    group_rank_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..n by `order` (pairs of column name and ascending flag).

    The order should be total (end with a unique column); rows equal on every
    order column are numbered in an arbitrary but valid order. Nulls come first
    where a column ascends, last where it descends.

    With `group_col`, `group_rank_col` also numbers rows 1..m within each value
    of `group_col` in the same order, in the same pass. The group column must
    have few distinct values (positions, say), as it is counted per partition.

    The rows are shuffled once, into ranges of the order, and written to the
    shared folder with the number of their partition. `partitions` sets how
    many there are; by default Spark fits them to the size of the rows.
    """
    by = sort_columns(order)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *by)
    placed = Staging(df.sparkSession).write(ranged.withColumn(_BUCKET, F.spark_partition_id()))
    groups = [group_col] if group_col else []
    sizes = placed.groupBy(_BUCKET, *groups).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row for each partition and group.
    before = lambda window: F.coalesce(F.sum(_COUNT).over(window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.groupBy(_BUCKET).agg(F.sum(_COUNT).alias(_COUNT)).select(_BUCKET, before(Window.partitionBy()).alias(_OFFSET))
    out = placed.join(offsets, _BUCKET).withColumn(
        rank_col, (F.col(_OFFSET) + F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*by))).cast("long")
    )
    if group_col:
        within = Window.partitionBy(_BUCKET, group_col).orderBy(*by)
        earlier = before(Window.partitionBy(group_col)).alias("__group_offset")
        group_offsets = sizes.select(F.col(_BUCKET).alias("__in"), F.col(group_col).alias("__of"), earlier)
        out = out.join(group_offsets, (F.col(_BUCKET) == F.col("__in")) & F.col(group_col).eqNullSafe(F.col("__of"))).withColumn(
            group_rank_col, (F.col("__group_offset") + F.row_number().over(within)).cast("int")
        ).drop("__group_offset", "__in", "__of")
    return out.drop(_BUCKET, _OFFSET)


def in_ordered_files(df: DataFrame, order: Sequence[tuple[str, bool]], apart: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """The rows of `df` partitioned so that a write stores them in `order`, one range of it to a file.

    With `apart`, which must be the first column of the order and have few
    distinct values, no file holds two values of that column. A value then has
    one file for each `rows_per_file` rows.
    """
    if not apart:
        by = sort_columns(order)
        return df.repartitionByRange(*by).sortWithinPartitions(*by)
    numbered = global_row_number(df, order, "__place", apart, "__within")
    sizes = numbered.groupBy(F.col(apart).alias("__apart")).agg(F.min("__place").alias("__first"), F.ceil(F.count(F.lit(1)) / rows_per_file).alias("__files"))
    found = sizes.orderBy("__first").collect()  # one row for each value
    ends = list(accumulate((r["__files"] for r in found), initial=0))
    starts = df.sparkSession.createDataFrame(
        [(r["__apart"], end) for r, end in zip(found, ends)], StructType([sizes.schema["__apart"], StructField("__start", LongType())])
    )
    file = F.col("__start") + F.floor((F.col("__within") - 1) / rows_per_file)
    placed = numbered.join(F.broadcast(starts), F.col(apart).eqNullSafe(F.col("__apart")))
    stored = placed.repartitionById(ends[-1] or 1, file.cast("int"))
    return stored.sortWithinPartitions("__place").select(*df.columns)
