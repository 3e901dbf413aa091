"""Stable sequential surrogate keys without a single-partition window.

``sequential_ids`` numbers rows 1..n in a total order. The rows are range
partitioned on the order columns and sorted inside each partition; every row
gets its position inside its partition, and a tiny per-partition count table
(one row per partition) turns those into global offsets. The frame is
checkpointed to the shared checkpoint folder first so that the count pass and
the numbering pass see exactly the same partitions.

Because the order is total and the ids depend only on it, equal inputs give
equal ids regardless of partitioning, and adding rows that sort after all
existing ones (a later first day) never changes earlier ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusledger.session import checkpoint_root, path_exists

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def unused_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` starts with: names behind them are free."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))


def sequential_ids(df: DataFrame, order: Sequence[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    own = unused_prefix(df)
    mid, part, pos, cnt, off = (f"{own}{name}" for name in ("mid", "part", "pos", "cnt", "off"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(mid, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn(part, F.shiftright(mid, _SHIFT)).withColumn(
        pos, F.col(mid) - F.shiftleft(F.col(part), _SHIFT) + 1
    )
    counts = ranged.groupBy(part).agg(F.max(pos).alias(cnt))
    offsets = counts.select(
        part,
        F.coalesce(
            F.sum(cnt).over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(off),
    )
    # offsets has one row per partition: a bounded, tiny broadcast.
    return ranged.join(F.broadcast(offsets), part).select(
        *df.columns, (F.col(off) + F.col(pos)).cast("bigint").alias(id_col)
    )


def numbered_within(
    df: DataFrame, group: Sequence[str], order: Sequence[str], id_col: str, partitions: int | None = None, id_type: str = "int"
) -> DataFrame:
    """Add ``id_col`` = 1, 2, ... within each ``group`` following ``order`` (a total order per group).

    The same range-partitioning scheme as :func:`sequential_ids`, with the
    group columns leading the sort: a group that holds a large share of the
    rows is spread over many partitions instead of being numbered by one task.
    The offset table has one row per (partition, group) that meets, at most
    partitions + groups rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    own = unused_prefix(df)
    mid, part, pos, cnt, off, first = (f"{own}{name}" for name in ("mid", "part", "pos", "cnt", "off", "first"))
    group, order = list(group), list(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn(mid, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn(part, F.shiftright(mid, _SHIFT)).withColumn(
        pos, F.col(mid) - F.shiftleft(F.col(part), _SHIFT)
    )
    counts = ranged.groupBy(part, *group).agg(F.min(pos).alias(first), F.count("*").alias(cnt))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        part, *group, first, F.coalesce(F.sum(cnt).over(before), F.lit(0)).alias(off)
    )
    # group values are never NULL here (callers number routed rows), so an equi-join on them is exact
    joined = ranged.join(offsets, [part, *group])
    return joined.select(
        *df.columns, (F.col(off) + F.col(pos) - F.col(first) + 1).cast(id_type).alias(id_col)
    )


def remembered_ids(rows: DataFrame, path: str, key: Sequence[str], id_col: str) -> DataFrame:
    """``rows`` with the ids that earlier runs gave their keys; new keys get the next free ones.

    ``path`` holds a table of keys and ids that only ever grows. A run appends its
    new keys in one commit, so a run that fails changes no id, and neither do rows
    that arrive later or vanish. Keys are unique in ``rows``, and NULL is a value
    like any other. One run at a time may write to ``path``.
    """
    spark, key = rows.sparkSession, list(key)
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))

    def known() -> DataFrame:
        stored = spark.read.schema(rows.select(*key, id_col).schema).parquet(path)
        return stored.select(*(F.col(c).alias(f"_{c}") for c in key), F.col(id_col).alias("_id"))

    new, last = rows.select(*key), 0
    if path_exists(spark, path):
        new, last = new.join(known(), same, "left_anti"), known().agg(F.max("_id")).first()[0] or 0
    numbered = sequential_ids(new, key, id_col)
    numbered.withColumn(id_col, F.col(id_col) + last).write.mode("append").parquet(path)
    return rows.drop(id_col).join(known(), same).withColumnRenamed("_id", id_col).select(*rows.columns)
