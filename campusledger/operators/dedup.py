"""Ordered deduplication and set operations.

Exports carry an explicit source order ``(load_date, file_mtime, source_file,
line_no)``. "Keep first" / "keep last" per key is computed with ``min_by`` /
``max_by`` over that order inside a ``groupBy``: Spark aggregates partially on
the map side, so a key holding a large share of the rows is reduced to one row
per input partition before the shuffle instead of being sorted whole in one
task (which a ``row_number`` window would do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_ORDER = ("load_date", "file_mtime", "source_file", "line_no")


def order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def _pick(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], first: bool, columns: Sequence[str] | None = None
) -> DataFrame:
    keys, columns = list(keys), list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    picker = F.min_by if first else F.max_by
    if not payload:
        return df.select(*columns).distinct()
    picked = df.groupBy(*keys).agg(picker(F.struct(*payload), order_struct(order)).alias("_kept"))
    return picked.select(*keys, "_kept.*").select(*columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = SOURCE_ORDER) -> DataFrame:
    """First whole row per key in ``order`` (the survivor is deterministic)."""
    return _pick(df, keys, order, first=True)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = SOURCE_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Last whole row per key in ``order``, NULL attributes included.

    With ``columns`` only those are returned, and only they and the order are read.
    """
    return _pick(df, keys, order, first=False, columns=columns)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows whose every listed column is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def insert_if_absent(df: DataFrame, raw_keys: Sequence[str], order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Staging load: each exact raw key is inserted once and the first row wins.

    Equivalent to appending the rows in source order into a table that rejects
    known keys; NULL keys are rejected. Reloading any file changes nothing.
    """
    return keep_first(drop_null_keys(df, raw_keys), raw_keys, order)


def union_sources(frames: Sequence[DataFrame], rank_col: str = "source_rank") -> DataFrame:
    """UNION ALL by column name, NULL-padded, tagging each row with its source position."""
    out = None
    for i, f in enumerate(frames):
        tagged = f.withColumn(rank_col, F.lit(i))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
