"""Taking a faulty load day back out of the stored master facts.

A day's export can turn out to be wrong after later days were merged on top of it.
:func:`take_back_day` gives the facts the history that they would have without that
day's rows. Only some keys can differ: those with a row of the day, and schedules and
receipts whose applicant was first known from it. Their history is built anew from
their other landing rows. Facts, applicants and the log of finished days change in
one commit, and later daily runs go on from there.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusledger.operators.daily_merge import FINISHED, Fact, entering, kept_out, rebuild_keys
from campusledger.plans import daily
from campusledger.session import scratch_path, stored
from campusledger.sources.landing import read_table
from campusledger.sources.store import WHOLE, TableStore, Written

APPLICANTS = "dim_mag_applicants"
WITHDRAWN_DAYS = "withdrawn_days"
WITHDRAWN_VERSIONS = "withdrawn_versions"

# The columns in which versions are compared, with what they are called in each fact; None where a fact lacks one.
COMPARED: dict[Fact, dict[str, str | None]] = {
    daily.MASTER_CONTRACTS: {"payment_status": "payment_status", "discount": "discount_percent", "amount": "semester_cost"},
    daily.MASTER_SCHEDULES: {"payment_status": "payment_status", "discount": "discount_value", "amount": None},
    daily.MASTER_PAYMENTS: {"payment_status": None, "discount": None, "amount": "payment_amount"},
}
TYPES = {"payment_status": "string", "discount": "decimal(18,4)", "amount": "decimal(18,4)"}


def _compared(fact: Fact, versions: DataFrame) -> DataFrame:
    values = (F.expr(name or "null").cast(TYPES[c]).alias(c) for c, name in COMPARED[fact].items())
    return versions.select(
        F.lit(fact.table).alias("fact"), F.col(fact.key).alias("version_key"), "valid_from", "valid_to", "is_current", *values
    )


def changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one side has, NULL equal to NULL, with ``change``: 'removed' or 'added'."""
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    counted = sides.groupBy(*before.columns).agg(F.sum("side").alias("side")).where("side != 0")
    return counted.withColumn("change", F.when(F.col("side") < 0, "removed").otherwise("added")).drop("side")


def _applicants_without(store: TableStore, contracts: DataFrame, day: date, first: date) -> Written:
    """The applicant dimension as the other days' contracts give it.

    An applicant whom no other day names keeps the id, should they return, but has no
    first day, and so lets no schedule or receipt into its fact.
    """
    applicants = store.read(APPLICANTS)
    doubtful = applicants.where((F.col("first_day") == day) | (F.col("seen_on") == day)).select("applicant_code", "applicant_id")
    codes = contracts.join(doubtful, "applicant_code", "left_semi").select("ods_contract_code").distinct()
    rows = contracts.join(codes, "ods_contract_code", "left_semi").where(F.col("load_date") != day)
    seen = daily.people_in(daily.new_states(rows, "ods_contract_code", first))
    seen = seen.groupBy("applicant_code").agg(F.min("day").alias("first_day"), F.max("newest").alias("newest"))
    renewed = doubtful.join(seen, "applicant_code", "left").select("applicant_code", "applicant_id", "first_day", "newest.*")
    return store.write(APPLICANTS, applicants.join(doubtful, "applicant_code", "left_anti").unionByName(renewed))


def _repaired_log(store: TableStore, versions: DataFrame, skipped: DataFrame) -> DataFrame:
    """The log of finished days after versions were removed and added, and other states kept out."""
    sign = F.when(F.col("change") == "added", 1).otherwise(-1)
    zero = F.lit(0)
    changes = (
        versions.select("fact", F.col("valid_from").alias("load_date"), sign.alias("more_opened"), zero.alias("more_closed"), zero.alias("more_skipped"))
        .unionByName(versions.where("valid_to is not null").select(
            "fact", F.col("valid_to").alias("load_date"), zero.alias("more_opened"), sign.alias("more_closed"), zero.alias("more_skipped")))
        .unionByName(skipped.select("fact", F.col("day").alias("load_date"), zero.alias("more_opened"), zero.alias("more_closed"), "more_skipped"))
    )
    more = [f"more_{c}" for c in ("opened", "closed", "skipped")]
    changes = changes.groupBy("fact", "load_date").agg(*(F.sum(c).alias(c) for c in more))
    log = store.read(FINISHED)
    so_far = Window.partitionBy("fact").orderBy("load_date")  # a row for each day
    return log.join(changes, ["fact", "load_date"], "left").fillna(0, more).select(
        "fact", "load_date", (F.col("opened") + F.col("more_opened")).alias("opened"), (F.col("closed") + F.col("more_closed")).alias("closed"),
        (F.col("current_rows") + F.sum(F.col("more_opened") - F.col("more_closed")).over(so_far)).alias("current_rows"),
        (F.col("skipped") + F.sum("more_skipped").over(so_far)).alias("skipped"),
    )


def take_back_day(spark: SparkSession, tables_dir: str, root: str, day: date) -> DataFrame:
    """Remove a finished load day from the master facts stored below ``root``; returns the versions removed and added.

    A version with a changed value gives a row of each. Taking a day back again changes
    nothing and returns the same rows. Other days taken back before stay out.
    """
    store = TableStore(spark, root)
    if FINISHED not in store:
        raise ValueError(f"no load day is finished below {root}")
    withdrawn = [row.load_date for row in store.read(WITHDRAWN_DAYS).collect()] if WITHDRAWN_DAYS in store else []
    if day not in withdrawn:
        _take_back(store, tables_dir, day, withdrawn)
    changes = store.read(WITHDRAWN_VERSIONS).where(F.col("taken_back") == F.lit(day))
    return changes.select("fact", "version_key", "valid_from", "change", "valid_to", "is_current", *TYPES)


def _take_back(store: TableStore, tables_dir: str, day: date, withdrawn: list[date]) -> None:
    spark = store.spark
    first, last = store.read(FINISHED).agg(F.min("load_date"), F.max("load_date")).first()
    if not first <= day <= last:
        raise ValueError(f"{day} is not among the finished days, {first} to {last}")

    def landing(table: str) -> DataFrame:
        rows = read_table(spark, tables_dir, table).where(F.col("load_date") <= last)
        return rows.where(~F.col("load_date").isin(withdrawn)) if withdrawn else rows

    contracts = daily.typed_contracts(landing("mag_contracts"))
    old = store.read(APPLICANTS)
    applicants = _applicants_without(store, contracts, day, first)
    new = store.read_written(applicants)
    newly_known = old.where(F.col("first_day") == day).select("applicant_code")
    sources = {
        daily.MASTER_CONTRACTS: (contracts.drop("full_name", "email"), daily.complete_contract, daily.complete_contract),
        daily.MASTER_SCHEDULES: (daily.typed_schedules(landing("mag_schedules")), daily.known_applicant(old), daily.known_applicant(new)),
        daily.MASTER_PAYMENTS: (daily.typed_payments(landing("mag_payments")), daily.known_applicant(old), daily.known_applicant(new)),
    }
    writes, changes, skipped = [applicants], [], []
    for fact, (typed, entry_before, entry_after) in sources.items():
        typed = typed.where(F.col(fact.key).isNotNull())
        keys = typed.where(F.col("load_date") == day).select(fact.key)
        if fact != daily.MASTER_CONTRACTS:
            keys = keys.unionByName(typed.join(newly_known, "applicant_code", "left_semi").select(fact.key))
        keys = stored(keys.distinct(), "keys")
        rows = stored(typed.join(keys, fact.key, "left_semi"), "rows")
        before = entering(fact, daily.new_states(rows, fact.key, first), entry_before)
        after = stored(entering(fact, daily.new_states(rows.where(F.col("load_date") != day), fact.key, first), entry_after), "states")
        versions = store.read(fact.table)
        rebuilt = rebuild_keys(store, fact, keys, after)
        if rebuilt:
            of_keys = lambda found: _compared(fact, found.join(keys, fact.key, "left_semi"))
            changes.append(changed_versions(of_keys(versions), of_keys(store.read_written(rebuilt[0]))))
        for states, sign in ((before, -1), (after, 1)):
            skipped.append(kept_out(states, first).select(F.lit(fact.table).alias("fact"), "day", (F.col("skipped") * sign).alias("more_skipped")))
        writes += rebuilt
    nothing = spark.createDataFrame([], "fact string, version_key string, valid_from date, valid_to date, is_current boolean, "
                                        + ", ".join(f"{c} {t}" for c, t in TYPES.items()) + ", change string")
    listed = reduce(DataFrame.unionByName, changes, nothing).withColumn("taken_back", F.lit(day))
    versions = store.write(WITHDRAWN_VERSIONS, listed, extended=WHOLE)
    log = _repaired_log(store, store.read_written(versions), reduce(DataFrame.unionByName, skipped))
    days = spark.createDataFrame([(day,)], "load_date date").coalesce(1)
    store.commit(*writes, versions, store.write(FINISHED, log.coalesce(1)), store.write(WITHDRAWN_DAYS, days, extended=WHOLE))


def warehouse_mag_undo_day(spark: SparkSession, tables_dir: str, day: date = date(2025, 7, 22)) -> DataFrame:
    """All load days merged into fresh master facts, then one taken back: the versions that this removes and adds."""
    root = scratch_path(spark, "undo-mag")
    daily.run_master_days(spark, tables_dir, root, days_at_once=60)
    return take_back_day(spark, tables_dir, root, day)
