"""Slowly changing dimensions, type 2, computed declaratively.

A daily SCD2 merge compares each day's batch row of a key with the key's
current version: a new key opens a version, a change in a tracked column
(NULL equal to NULL) closes the current version at that day and opens a new
one, and anything else changes nothing. Because the current version always
carries the tracked values of the last batch row that reached the merge, the
whole history after any number of daily runs equals:

    versions = batch rows whose tracked values differ from the previous batch
               row of the same key (ordered by day), or that are the first;
    valid_to = the next version's valid_from.

So instead of replaying the days one by one, the history is one window pass
partitioned by the natural key over the "daily states" (one row per key and
day on which the key's batch row can have changed). A key has at most one
state per load day, so window partitions stay small even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusledger.operators.dedup import SOURCE_ORDER, order_struct


def _same(cols: Sequence[str], w: Window) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.lag(c).over(w))
    return cond


def history_from_states(
    states: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    day_col: str = "day",
) -> DataFrame:
    """SCD2 versions from daily states.

    ``states`` holds at most one row per (key, day): the key's batch row on the
    runs where it may have changed. Returns one row per version with
    ``valid_from``, ``valid_to`` and ``is_current`` added (``day_col`` dropped).
    """
    w = Window.partitionBy(*keys).orderBy(day_col)
    first = F.row_number().over(w) == 1
    flagged = states.withColumn("_opens", first | ~_same(tracked, w))
    versions = flagged.where("_opens").drop("_opens")
    wv = Window.partitionBy(*keys).orderBy(day_col)
    return (
        versions.withColumn("valid_from", F.col(day_col))
        .withColumn("valid_to", F.lead(day_col).over(wv))
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop(day_col)
    )


def last_state_per_day(
    staged: DataFrame, keys: Sequence[str], day_col: str = "load_date", order: Sequence[str] = SOURCE_ORDER, columns: Sequence[str] | None = None
) -> DataFrame:
    """Daily states of a keep-last table: per key and day, the last row of that day.

    After the run of day D the keep-last table holds, for each key, the last
    row with load_date <= D, i.e. the last row of the latest such day. With
    ``columns`` states have only those, and only they and the order are read.
    """
    keys = list(keys)
    payload = [c for c in columns or staged.columns if c not in keys]
    picked = staged.groupBy(*keys, F.col(day_col).alias("day")).agg(
        F.max_by(F.struct(*payload), order_struct(order)).alias("_kept")
    )
    return picked.select(*keys, "day", "_kept.*")


def first_state(staged: DataFrame, keys: Sequence[str], day_col: str = "load_date", order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Daily states of a keep-first table: the first row ever, from its day on.

    The first row in source order never changes once present, so the key has
    exactly one state.
    """
    keys = list(keys)
    payload = [c for c in staged.columns if c not in keys]
    picked = staged.groupBy(*keys).agg(F.min_by(F.struct(*payload), order_struct(order)).alias("_kept"))
    return picked.select(*keys, "_kept.*").withColumn("day", F.col(day_col))


def gate_states_by_first_day(
    states: DataFrame,
    keys: Sequence[str],
    gate_first_day: Column,
    day_col: str = "day",
) -> DataFrame:
    """Delay states that only reach the merge once a looked-up parent exists.

    ``gate_first_day`` is the first run day on which the state's lookup (for
    example its applicant in the applicant dimension) succeeds; NULL means
    never. A state active on [day, next state's day) enters the merge on
    greatest(day, gate) if that is still inside its active range.
    """
    w = Window.partitionBy(*keys).orderBy(day_col)
    with_next = states.withColumn("_next_day", F.lead(day_col).over(w)).withColumn("_gate", gate_first_day)
    effective = F.greatest(F.col(day_col), F.col("_gate"))
    return (
        with_next.where(F.col("_gate").isNotNull() & (F.col("_next_day").isNull() | (effective < F.col("_next_day"))))
        .withColumn(day_col, effective)
        .drop("_next_day", "_gate")
    )


def classify_batch(
    batch: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Label batch rows 'new', 'changed' or 'unchanged' against current versions.

    ``current`` holds the current versions (with ``valid_from``). Returns the
    batch keys with ``action`` and ``close_from`` (the valid_from of the version
    to close, for changed rows).
    """
    cur = current.select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked], F.col("valid_from").alias("_cur_from"))
    joined = batch.join(cur, list(keys), "left")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    action = F.when(F.col("_cur_from").isNull(), F.lit("new")).when(~same, F.lit("changed")).otherwise(F.lit("unchanged"))
    return joined.select(
        *keys,
        action.alias("action"),
        F.when(F.col("_cur_from").isNotNull() & ~same, F.col("_cur_from")).alias("close_from"),
    )
