"""Master admissions warehouse: staging -> typed ODS -> dimensions and SCD2 facts -> marts.

Landing tables: ``mag_contracts``, ``mag_schedules``, ``mag_payments``,
``mag_criteria``, ``mag_plan``.

Staging is insert-if-absent on the exact raw key (the first row ever loaded
wins). ODS tables type and cleanse the staged rows and keep the last staged
row per cleansed key. Facts are SCD2 histories of one daily run per load day;
they are derived in one pass from the ODS "daily states" (see
``campusledger.operators.scd2``).

Every ``*_job(spark, tables_dir)`` function returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusledger import functions as C
from campusledger.operators import scd2
from campusledger.operators.dedup import SOURCE_ORDER, insert_if_absent, keep_first, keep_last, union_sources
from campusledger.operators.keys import sequential_ids
from campusledger.session import stored
from campusledger.sources.landing import Computed, StoredTables, read_table, stored_as

LINEAGE = list(SOURCE_ORDER)

CONTRACT_TEXT = (
    "contract_code", "contract_index", "applicant_code", "payment_status", "applicant_name", "source", "city",
    "specialization", "faculty", "program_name", "application_text", "submission_type", "payment_method",
    "customer_type", "ip_status", "comments", "responsible", "link", "customer_name", "customer_email", "email",
)
ODS_CONTRACT_COLUMNS = (
    "code", "contract_code", "has_files", "is_active", "contract_index", "has_errors", "applicant_code",
    "payment_status", "applicant_name", "contract_date", "source", "city", "specialization", "faculty",
    "program_name", "application_id", "application_text", "submission_type", "payment_method", "party_count",
    "customer_type", "ip_status", "start_date", "end_date", "comments", "responsible", "discount_percent", "link",
    "semester_cost", "total_sum", "customer_name", "customer_email", "email",
)
CONTRACT_TRACKED = ("payment_status", "discount_percent", "semester_cost")
SCHEDULE_TRACKED = ("discount_value", "payment_status")
PAYMENT_TRACKED = ("payment_amount",)


def _dec(c: str):
    return C.locale_decimal(c, 18, 4, unicode_spaces=False)


# ---------------------------------------------------------------- typing


def type_contracts(df: DataFrame) -> DataFrame:
    """Typed master contract rows (33 columns) plus the lineage columns."""
    cols = {c: C.sentinel_text(c) for c in CONTRACT_TEXT}
    cols.update(
        code=C.sentinel_text("contract_code"),
        has_files=C.master_boolean("has_files"),
        has_errors=C.master_boolean("has_errors"),
        is_active=C.truncated_int("is_active"),
        party_count=C.truncated_int("party_count"),
        discount_percent=_dec("discount_percent"),
        semester_cost=_dec("semester_cost"),
        total_sum=_dec("total_sum"),
        contract_date=C.dayfirst_date("contract_date"),
        start_date=C.dayfirst_date("start_date"),
        end_date=C.dayfirst_date("end_date"),
        application_id=C.application_ref("application_text"),
    )
    return df.select(*[cols[c].alias(c) for c in ODS_CONTRACT_COLUMNS], *LINEAGE)


def type_schedules(df: DataFrame) -> DataFrame:
    text = ("owner", "applicant_name", "applicant_code", "discount_text", "payment_status", "reg_number")
    cols = {c: C.sentinel_text(c) for c in text}
    cols.update(
        schedule_code=F.col("schedule_code"),
        semester_cost=_dec("semester_cost"),
        discount_value=_dec("discount_value"),
        discount_percent=_dec("discount_percent"),
    )
    order = ("schedule_code", "owner", "semester_cost", "applicant_name", "applicant_code", "discount_text",
             "discount_value", "payment_status", "reg_number", "discount_percent")
    return df.select(*[cols[c].alias(c) for c in order], *LINEAGE)


ODS_PAYMENT_COLUMNS = (
    "payment_id", "deletion_mark", "payment_date_upload", "payment_amount", "contract_code", "payment_name",
    "specialization", "applicant_code", "has_security_payment", "applicant_name", "payment_date", "comments",
    "payment_type", "responsible",
)


def type_payments(df: DataFrame) -> DataFrame:
    renamed = {
        "contract_code": "contract_code_ref", "specialization": "specialization_payment",
        "comments": "payment_comments", "responsible": "payment_responsible",
    }
    text = ("contract_code", "payment_name", "specialization", "applicant_code", "applicant_name", "comments",
            "payment_type", "responsible")
    cols = {c: C.sentinel_text(renamed.get(c, c)) for c in text}
    cols.update(
        payment_id=C.truncated_int("payment_id"),
        deletion_mark=C.master_boolean("deletion_mark"),
        has_security_payment=C.master_boolean("has_security_payment"),
        payment_amount=_dec("payment_amount"),
        payment_date_upload=C.dayfirst_date("payment_date_upload"),
        payment_date=C.dayfirst_date("payment_date"),
    )
    return df.select(*[cols[c].alias(c) for c in ODS_PAYMENT_COLUMNS], *LINEAGE)


def type_criteria(df: DataFrame) -> DataFrame:
    return df.select(
        C.sentinel_text("program_name").alias("program_name"),
        C.truncated_int("criteria_id").alias("criteria_id"),
        *LINEAGE,
    )


def type_plan(df: DataFrame) -> DataFrame:
    return df.select(
        C.sentinel_text("program_name").alias("program_name"),
        C.truncated_int("budget_seats").alias("budget_seats"),
        C.truncated_int("contract_seats").alias("contract_seats"),
        *LINEAGE,
    )


# ---------------------------------------------------------------- staging


def staged(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """Insert-if-absent staging of one master entity on its exact raw key."""
    keys = {
        "contracts": ["contract_code"], "schedules": ["schedule_code"], "payments": ["payment_id"],
        "criteria": ["program_name", "criteria_id"], "plan": ["program_name"],
    }[entity]
    return insert_if_absent(read_table(spark, tables_dir, f"mag_{entity}"), keys)


@stored_as("typed_mag_contracts")
@stored_as("ods_mag_contracts", only_load=True)
def typed_staged_contracts(spark, tables_dir) -> DataFrame:
    return type_contracts(staged(spark, tables_dir, "contracts")).where(F.col("code").isNotNull())


@stored_as("typed_mag_schedules")
@stored_as("ods_mag_schedules", only_load=True)
def typed_staged_schedules(spark, tables_dir) -> DataFrame:
    return type_schedules(staged(spark, tables_dir, "schedules"))


@stored_as("typed_mag_payments")
@stored_as("ods_mag_payments", only_load=True)
def typed_staged_payments(spark, tables_dir) -> DataFrame:
    return type_payments(staged(spark, tables_dir, "payments")).where(F.col("payment_id").isNotNull())


@stored_as("ods_mag_admission_plan", only_load=True)
def typed_staged_plan(spark, tables_dir) -> DataFrame:
    return type_plan(staged(spark, tables_dir, "plan")).where(F.col("program_name").isNotNull())


# ---------------------------------------------------------------- ODS


@stored_as("ods_mag_contracts", lineage=True)
def ods_contracts(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    out = keep_last(typed_staged_contracts(spark, tables_dir), ["code"])
    return out if with_lineage else out.drop(*LINEAGE)


@stored_as("ods_mag_schedules", lineage=True)
def ods_schedules(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    out = keep_last(typed_staged_schedules(spark, tables_dir), ["schedule_code"])
    return out if with_lineage else out.drop(*LINEAGE)


@stored_as("ods_mag_payments", lineage=True)
def ods_payments(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    out = keep_last(typed_staged_payments(spark, tables_dir), ["payment_id"])
    return out if with_lineage else out.drop(*LINEAGE)


@stored_as("ods_mag_criteria")
def ods_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_criteria(staged(spark, tables_dir, "criteria")).select("program_name", "criteria_id").distinct()


@stored_as("ods_mag_admission_plan", lineage=True)
def ods_plan(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    out = keep_last(typed_staged_plan(spark, tables_dir), ["program_name"])
    return out if with_lineage else out.drop(*LINEAGE)


# Contract columns that dimensions, facts and marts use; the rest, long comments included, is not kept for them.
STAR_CONTRACT_COLUMNS = (
    "code", "applicant_code", "applicant_name", "email", "specialization", "program_name", "faculty", "application_id", "contract_date",
    "has_files", "is_active", "payment_status", "discount_percent", "semester_cost", "total_sum", *LINEAGE,
)


def typed_once(spark: SparkSession, tables_dir: str | StoredTables, *entities: str, contract_columns: Sequence[str] = ("*",)) -> dict[str, DataFrame]:
    """The typed rows of some entities, stored for this run, by the names under which jobs look for them."""
    jobs = {"contracts": typed_staged_contracts, "schedules": typed_staged_schedules, "payments": typed_staged_payments}
    typed = {e: jobs[e](spark, tables_dir) for e in entities}
    if "contracts" in typed:
        typed["contracts"] = typed["contracts"].select(*contract_columns)
    return {f"typed_mag_{e}": stored(rows, f"typed-{e}") for e, rows in typed.items()}


def typing_once(*entities: str) -> Callable:
    """Mark a job whose parts all start from the typed rows of some entities: these are then typed once and stored."""

    def mark(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(job)
        def with_typed_rows(spark: SparkSession, tables_dir: str | StoredTables) -> DataFrame:
            if isinstance(tables_dir, StoredTables):
                return job(spark, tables_dir)
            held = typed_once(spark, tables_dir, *entities, contract_columns=STAR_CONTRACT_COLUMNS)
            return job(spark, StoredTables(tables_dir, Computed(held), frozenset(held)))

        return with_typed_rows

    return mark


def rejected_payment_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged receipt rows whose payment id does not parse (rejected from ODS)."""
    return type_payments(staged(spark, tables_dir, "payments")).where(F.col("payment_id").isNull())


# ---------------------------------------------------------------- dimensions


def _normalized_programs(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, C.normalize_program_name(col)).where(F.col(col).isNotNull() & ~C.is_total_line(col))


def dim_programs_unkeyed(contracts: DataFrame, criteria: DataFrame, plan: DataFrame) -> DataFrame:
    """Programme names from contracts (by code), then criteria, then plan; first wins."""
    from_contracts = contracts.select(
        C.normalize_program_name("specialization").alias("program_name"),
        F.col("program_name").alias("specialization"),
        "faculty",
        F.col("code").alias("_ord"),
    ).where(F.col("program_name").isNotNull())
    from_criteria = _normalized_programs(criteria.select("program_name"), "program_name")
    from_plan = _normalized_programs(plan.select("program_name"), "program_name")
    stacked = union_sources([from_contracts, from_criteria, from_plan], "_src")
    picked = keep_first(stacked, ["program_name"], ["_src", "_ord"])
    return picked.select("program_name", "specialization", "faculty")


@stored_as("dim_mag_programs")
def dim_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = dim_programs_unkeyed(ods_contracts(spark, tables_dir), ods_criteria(spark, tables_dir), ods_plan(spark, tables_dir))
    return sequential_ids(base, ["program_name"], "program_id").select("program_id", "program_name", "specialization", "faculty")


@stored_as("dim_mag_applicants")
def dim_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and e-mail from each applicant's greatest contract code."""
    ods = ods_contracts(spark, tables_dir).where(F.col("applicant_code").isNotNull())
    picked = ods.groupBy("applicant_code").agg(
        F.max_by(F.struct(F.col("applicant_name").alias("full_name"), "email"), F.col("code")).alias("_r")
    )
    base = picked.select("applicant_code", "_r.full_name", "_r.email")
    return sequential_ids(base, ["applicant_code"], "applicant_id").select("applicant_id", "applicant_code", "full_name", "email")


@stored_as("dim_mag_criteria")
def dim_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _normalized_programs(ods_criteria(spark, tables_dir), "program_name").distinct()
    return sequential_ids(base, ["program_name", "criteria_id"], "dim_criteria_id").select(
        "dim_criteria_id", "program_name", "criteria_id"
    )


@stored_as("dim_mag_admission_plans")
def dim_admission_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats per normalised programme; the last raw name in binary order wins."""
    plan = ods_plan(spark, tables_dir).withColumn("_raw", F.col("program_name"))
    norm = _normalized_programs(plan, "program_name")
    picked = norm.groupBy("program_name").agg(
        F.max_by(F.struct("budget_seats", "contract_seats"), F.col("_raw")).alias("_r")
    )
    base = picked.select("program_name", "_r.budget_seats", "_r.contract_seats")
    return sequential_ids(base, ["program_name"], "plan_id").select("plan_id", "program_name", "budget_seats", "contract_seats")


# ---------------------------------------------------------------- facts


def contract_states(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """ODS contract row of each code on every day a new staged row arrived for it, or only some ``columns`` of it."""
    return scd2.last_state_per_day(typed_staged_contracts(spark, tables_dir), ["code"], columns=columns)


def applicant_first_days(contract_states_df: DataFrame) -> DataFrame:
    """First run day on which each applicant code is in the applicant dimension."""
    return (
        contract_states_df.where(F.col("applicant_code").isNotNull())
        .groupBy("applicant_code")
        .agg(F.min("day").alias("first_day"))
    )


FACT_CONTRACT_COLUMNS = (
    "ods_contract_code", "applicant_code", "program_name", "application_id", "contract_date", "has_files",
    "is_active", "payment_status", "discount_percent", "semester_cost", "total_sum", "load_date", "valid_from",
    "valid_to", "is_current",
)
# What the facts take from the daily states of each entity.
CONTRACT_STATE = ("specialization", *FACT_CONTRACT_COLUMNS[1:2], *FACT_CONTRACT_COLUMNS[3:11])
SCHEDULE_STATE = ("applicant_code", "owner", "discount_value", "payment_status")
PAYMENT_STATE = ("applicant_code", "contract_code", "payment_date", "payment_amount", "payment_name", "has_security_payment")


@stored_as("fact_mag_contracts")
def fact_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = contract_states(spark, tables_dir, CONTRACT_STATE).withColumn("program_name", C.normalize_program_name("specialization"))
    states = states.where(F.col("applicant_code").isNotNull() & F.col("program_name").isNotNull())
    hist = scd2.history_from_states(states, ["code"], CONTRACT_TRACKED)
    return hist.select(
        F.col("code").alias("ods_contract_code"),
        *[c for c in FACT_CONTRACT_COLUMNS[1:11]],
        F.col("valid_from").alias("load_date"),
        "valid_from", "valid_to", "is_current",
    )


def _gated_history(states: DataFrame, keys, tracked, first_days: DataFrame) -> DataFrame:
    fd = first_days.select(F.col("applicant_code").alias("_gate_code"), F.col("first_day").alias("_gate_day"))
    joined = states.join(fd, F.col("applicant_code") == F.col("_gate_code"), "left")
    gated = scd2.gate_states_by_first_day(joined, keys, F.col("_gate_day")).drop("_gate_code", "_gate_day")
    return scd2.history_from_states(gated, keys, tracked)


@stored_as("fact_mag_schedules")
def fact_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = scd2.last_state_per_day(typed_staged_schedules(spark, tables_dir), ["schedule_code"], columns=SCHEDULE_STATE)
    first_days = applicant_first_days(contract_states(spark, tables_dir, ["applicant_code"]))
    hist = _gated_history(states, ["schedule_code"], SCHEDULE_TRACKED, first_days)
    return hist.select(
        "schedule_code", "applicant_code", "owner", "discount_value", "payment_status",
        F.col("valid_from").alias("load_date"), "valid_from", "valid_to", "is_current",
    )


@stored_as("fact_mag_payments")
def fact_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = scd2.last_state_per_day(typed_staged_payments(spark, tables_dir), ["payment_id"], columns=PAYMENT_STATE)
    first_days = applicant_first_days(contract_states(spark, tables_dir, ["applicant_code"]))
    hist = _gated_history(states, ["payment_id"], PAYMENT_TRACKED, first_days)
    return hist.select(
        F.col("payment_id").cast("string").alias("payment_id"), "applicant_code", "contract_code", "payment_date",
        "payment_amount", "payment_name", "has_security_payment",
        F.col("valid_from").alias("load_date"), "valid_from", "valid_to", "is_current",
    )


def orphan_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ODS schedules whose applicant is missing from the applicant dimension (not loaded)."""
    apps = dim_applicants(spark, tables_dir).select("applicant_code")
    return ods_schedules(spark, tables_dir).join(apps, "applicant_code", "left_anti")


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ODS receipts whose applicant is missing from the applicant dimension (not loaded)."""
    apps = dim_applicants(spark, tables_dir).select("applicant_code")
    return ods_payments(spark, tables_dir).join(apps, "applicant_code", "left_anti")


# ---------------------------------------------------------------- marts


@typing_once("contracts")
def mart_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = fact_contracts(spark, tables_dir).where("is_current")
    apps = dim_applicants(spark, tables_dir).select("applicant_code", "full_name", "email")
    progs = dim_programs(spark, tables_dir).select(
        F.col("program_name").alias("_p"), F.col("program_name").alias("dim_program_name"), "specialization", "faculty"
    )
    j = fact.join(apps, "applicant_code", "left").join(progs, F.col("program_name") == F.col("_p"), "left")
    return j.select(
        "ods_contract_code", "application_id", "applicant_code", "full_name", "email",
        F.col("dim_program_name").alias("program_name"), "specialization", "faculty", "payment_status",
        "discount_percent", "semester_cost", "total_sum", "has_files", "is_active", "valid_from", "valid_to",
        "is_current", "load_date",
    )


@typing_once("contracts", "payments")
def mart_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    pay = fact_payments(spark, tables_dir).where("is_current")
    apps = dim_applicants(spark, tables_dir).select("applicant_code", "full_name")
    cur = fact_contracts(spark, tables_dir).where("is_current").select(
        F.col("ods_contract_code").alias("_cc"),
        F.col("payment_status").alias("contract_status"),
        F.col("discount_percent").alias("contract_discount"),
        F.col("program_name").alias("_cprog"),
    )
    progs = dim_programs(spark, tables_dir).select(
        F.col("program_name").alias("_p"), F.col("program_name").alias("dim_program_name"), "specialization"
    )
    j = (
        pay.join(apps, "applicant_code", "left")
        .join(cur, F.col("contract_code") == F.col("_cc"), "left")
        .join(progs, F.col("_cprog") == F.col("_p"), "left")
    )
    return j.select(
        "payment_id", "contract_code", "applicant_code", "full_name", F.col("dim_program_name").alias("program_name"),
        "specialization", "payment_date", "payment_amount", "payment_name", "has_security_payment",
        "contract_status", "contract_discount", "valid_from", "valid_to", "is_current", "load_date",
    )


@typing_once("contracts")
def mart_admission_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = fact_contracts(spark, tables_dir).where("is_current")
    progs = dim_programs(spark, tables_dir).select(
        F.col("program_name").alias("_p"), F.col("program_name").alias("dim_program_name"), "specialization", "faculty"
    )
    plans = dim_admission_plans(spark, tables_dir).select(F.col("program_name").alias("_pp"), "budget_seats", "contract_seats")
    j = fact.join(progs, F.col("program_name") == F.col("_p"), "left").join(
        plans, F.col("program_name") == F.col("_pp"), "left"
    )
    zero = F.lit(0)
    return j.groupBy(
        F.col("dim_program_name").alias("program_name"), "specialization", "faculty", "payment_status",
        "budget_seats", "contract_seats",
    ).agg(
        F.count_distinct("applicant_code").alias("applicant_count"),
        F.count("*").alias("contract_count"),
        F.coalesce(F.sum("total_sum"), zero.cast("decimal(28,4)")).alias("total_revenue"),
        F.coalesce(F.avg("discount_percent"), zero.cast("decimal(22,8)")).alias("avg_discount"),
        F.coalesce(F.sum("semester_cost"), zero.cast("decimal(28,4)")).alias("total_semester_cost"),
    ).select(
        "program_name", "specialization", "faculty", "payment_status", "applicant_count", "contract_count",
        "total_revenue", "avg_discount", "total_semester_cost", "budget_seats", "contract_seats",
    )


@typing_once("contracts")
def mart_contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = fact_contracts(spark, tables_dir)
    apps = dim_applicants(spark, tables_dir).select("applicant_code", "full_name")
    progs = dim_programs(spark, tables_dir).select(
        F.col("program_name").alias("_p"), F.col("program_name").alias("dim_program_name"), "specialization", "faculty"
    )
    j = fact.join(apps, "applicant_code", "left").join(progs, F.col("program_name") == F.col("_p"), "left")
    w = Window.partitionBy("ods_contract_code").orderBy("valid_from")
    return j.select(
        "ods_contract_code", "application_id", "applicant_code", "full_name",
        F.col("dim_program_name").alias("program_name"), "specialization", "faculty", "payment_status",
        "discount_percent", "semester_cost", "valid_from", "valid_to", "is_current", "load_date",
        F.row_number().over(w).alias("version_num"),
    )


def _current_payments_by_applicant(spark, tables_dir) -> DataFrame:
    return (
        fact_payments(spark, tables_dir)
        .where("is_current")
        .groupBy("applicant_code")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_amount").alias("_paid"),
            F.max("payment_date").alias("_last"),
        )
    )


@typing_once("contracts", "schedules", "payments")
def mart_schedule_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current schedule, the applicant's current receipts (pre-aggregated per applicant)."""
    sched = fact_schedules(spark, tables_dir).where("is_current")
    pays = _current_payments_by_applicant(spark, tables_dir)
    apps = dim_applicants(spark, tables_dir).select("applicant_code", "full_name")
    j = sched.join(pays, "applicant_code", "left").join(apps, "applicant_code", "left")
    return j.select(
        "schedule_code", "owner", "applicant_code", "full_name", "payment_status", "discount_value",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("_paid", F.lit(0).cast("decimal(28,4)")).alias("total_paid"),
        F.coalesce("_last", F.lit("1900-01-01").cast("date")).alias("last_payment_date"),
        "valid_from", "valid_to", "is_current",
    )


@typing_once("contracts", "payments")
def mart_applicant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: contract versions, receipts, programme list and total paid.

    ``total_paid`` keeps the established fan-out: the current receipts' sum is
    multiplied by the applicant's number of contract versions (at least 1).
    """
    apps = dim_applicants(spark, tables_dir)
    fact = fact_contracts(spark, tables_dir)
    progs = dim_programs(spark, tables_dir).select(F.col("program_name").alias("_p"), F.col("program_name").alias("_dp"))
    versions = fact.join(progs, F.col("program_name") == F.col("_p"), "left").groupBy("applicant_code").agg(
        F.count_if(F.col("is_current")).alias("active_contracts"),
        F.count_if(~F.col("is_current")).alias("closed_contracts"),
        F.count("*").alias("_versions"),
        F.array_join(F.array_sort(F.collect_set("_dp")), ", ").alias("_programs"),
    )
    pays = fact_payments(spark, tables_dir).where("is_current").groupBy("applicant_code").agg(
        F.count("*").alias("payments_count"), F.sum("payment_amount").alias("_paid")
    )
    j = apps.join(versions, "applicant_code", "left").join(pays, "applicant_code", "left")
    paid = F.coalesce("_paid", F.lit(0).cast("decimal(28,4)"))
    return j.select(
        "applicant_code", "full_name", "email",
        F.coalesce("active_contracts", F.lit(0)).cast("bigint").alias("active_contracts"),
        F.coalesce("closed_contracts", F.lit(0)).cast("bigint").alias("closed_contracts"),
        F.coalesce("payments_count", F.lit(0)).cast("bigint").alias("payments_count"),
        F.nullif(F.col("_programs"), F.lit("")).alias("programs"),
        (paid * F.greatest(F.coalesce("_versions", F.lit(0)), F.lit(1))).cast("decimal(38,4)").alias("total_paid"),
    )


# Reference SQL (DuckDB dialect, mag_plan registered as a view) stating what
# ods_mag_admission_plan returns; the tests compare the Spark job with it.
ODS_ADMISSION_PLAN_SQL = """
WITH staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY program_name ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM mag_plan WHERE program_name IS NOT NULL
    ) WHERE k = 1
), typed AS (
    SELECT
        CASE WHEN program_name IN ('', 'None') THEN NULL
             ELSE regexp_replace(program_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')
        END AS program_name,
        TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(budget_seats, ' ', ''), ',', '.'),
            '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER)
            AS budget_seats,
        TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(contract_seats, ' ', ''), ',', '.'),
            '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER)
            AS contract_seats,
        load_date, file_mtime, source_file, line_no
    FROM staged
)
SELECT program_name, budget_seats, contract_seats FROM (
    SELECT *, row_number() OVER (
        PARTITION BY program_name ORDER BY load_date DESC, file_mtime DESC, source_file DESC, line_no DESC) AS k
    FROM typed WHERE program_name IS NOT NULL
) WHERE k = 1
"""


# Reference SQL (DuckDB dialect, mag_schedules registered as a view) stating
# what ods_mag_schedules returns; the tests compare the Spark job with it.
ODS_SCHEDULES_SQL = """
WITH staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY schedule_code ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM mag_schedules
        WHERE schedule_code IS NOT NULL
    )
    WHERE k = 1
)
SELECT
    schedule_code,
    CASE WHEN owner IN ('', 'None') THEN NULL ELSE regexp_replace(owner, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS owner,
    TRY_CAST(replace(regexp_replace(replace(semester_cost, ' ', ''), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS semester_cost,
    CASE WHEN applicant_name IN ('', 'None') THEN NULL ELSE regexp_replace(applicant_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS applicant_name,
    CASE WHEN applicant_code IN ('', 'None') THEN NULL ELSE regexp_replace(applicant_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS applicant_code,
    CASE WHEN discount_text IN ('', 'None') THEN NULL ELSE regexp_replace(discount_text, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS discount_text,
    TRY_CAST(replace(regexp_replace(replace(discount_value, ' ', ''), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS discount_value,
    CASE WHEN payment_status IN ('', 'None') THEN NULL ELSE regexp_replace(payment_status, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS payment_status,
    CASE WHEN reg_number IN ('', 'None') THEN NULL ELSE regexp_replace(reg_number, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS reg_number,
    TRY_CAST(replace(regexp_replace(replace(discount_percent, ' ', ''), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS discount_percent
FROM staged
"""

# Reference SQL (DuckDB dialect, mag_criteria registered as a view) stating
# what ods_mag_criteria returns; the tests compare the Spark job with it.
ODS_CRITERIA_SQL = """
WITH staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY program_name, criteria_id ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM mag_criteria
        WHERE program_name IS NOT NULL AND criteria_id IS NOT NULL
    )
    WHERE k = 1
)
SELECT DISTINCT
    CASE WHEN program_name IN ('', 'None') THEN NULL
         ELSE regexp_replace(program_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')
    END AS program_name,
    TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(criteria_id, ' ', ''), ',', '.'),
        '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER)
        AS criteria_id
FROM staged
"""


# Reference SQL (DuckDB dialect, mag_payments registered as a view) stating
# what ods_mag_payments returns; the tests compare the Spark job with it.
ODS_PAYMENTS_SQL = """
WITH staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY payment_id ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM mag_payments
        WHERE payment_id IS NOT NULL
    )
    WHERE k = 1
), typed AS (
    SELECT
        TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(payment_id, ' ', ''), ',', '.'), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS payment_id,
        CASE WHEN lower(regexp_replace(deletion_mark, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('да', 'yes', '1', 'true') THEN TRUE WHEN lower(regexp_replace(deletion_mark, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('нет', 'no', '0', 'false') THEN FALSE END AS deletion_mark,
        coalesce(CAST(try_strptime(regexp_replace(payment_date_upload, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y') AS DATE), CAST(try_strptime(regexp_replace(payment_date_upload, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y %H:%M:%S') AS DATE)) AS payment_date_upload,
        TRY_CAST(replace(regexp_replace(replace(payment_amount, ' ', ''), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS payment_amount,
        CASE WHEN contract_code_ref IN ('', 'None') THEN NULL ELSE regexp_replace(contract_code_ref, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS contract_code,
        CASE WHEN payment_name IN ('', 'None') THEN NULL ELSE regexp_replace(payment_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS payment_name,
        CASE WHEN specialization_payment IN ('', 'None') THEN NULL ELSE regexp_replace(specialization_payment, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS specialization,
        CASE WHEN applicant_code IN ('', 'None') THEN NULL ELSE regexp_replace(applicant_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS applicant_code,
        CASE WHEN lower(regexp_replace(has_security_payment, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('да', 'yes', '1', 'true') THEN TRUE WHEN lower(regexp_replace(has_security_payment, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('нет', 'no', '0', 'false') THEN FALSE END AS has_security_payment,
        CASE WHEN applicant_name IN ('', 'None') THEN NULL ELSE regexp_replace(applicant_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS applicant_name,
        coalesce(CAST(try_strptime(regexp_replace(payment_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y') AS DATE), CAST(try_strptime(regexp_replace(payment_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y %H:%M:%S') AS DATE)) AS payment_date,
        CASE WHEN payment_comments IN ('', 'None') THEN NULL ELSE regexp_replace(payment_comments, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS comments,
        CASE WHEN payment_type IN ('', 'None') THEN NULL ELSE regexp_replace(payment_type, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS payment_type,
        CASE WHEN payment_responsible IN ('', 'None') THEN NULL ELSE regexp_replace(payment_responsible, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS responsible,
        load_date, file_mtime, source_file, line_no
    FROM staged
)
SELECT payment_id, deletion_mark, payment_date_upload, payment_amount, contract_code, payment_name, specialization, applicant_code, has_security_payment, applicant_name, payment_date, comments, payment_type, responsible
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY payment_id ORDER BY load_date DESC, file_mtime DESC, source_file DESC, line_no DESC) AS k
    FROM typed
    WHERE payment_id IS NOT NULL
)
WHERE k = 1
"""


# Reference SQL (DuckDB dialect, mag_contracts registered as a view) stating
# what ods_mag_contracts returns; the tests compare the Spark job with it.
ODS_CONTRACTS_SQL = """
WITH staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY contract_code ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM mag_contracts
        WHERE contract_code IS NOT NULL
    )
    WHERE k = 1
), typed AS (
    SELECT
        CASE WHEN contract_code IN ('', 'None') THEN NULL ELSE regexp_replace(contract_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS code,
        CASE WHEN contract_code IN ('', 'None') THEN NULL ELSE regexp_replace(contract_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS contract_code,
        CASE WHEN lower(regexp_replace(has_files, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('да', 'yes', '1', 'true') THEN TRUE WHEN lower(regexp_replace(has_files, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('нет', 'no', '0', 'false') THEN FALSE END AS has_files,
        TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(is_active, ' ', ''), ',', '.'), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS is_active,
        CASE WHEN contract_index IN ('', 'None') THEN NULL ELSE regexp_replace(contract_index, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS contract_index,
        CASE WHEN lower(regexp_replace(has_errors, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('да', 'yes', '1', 'true') THEN TRUE WHEN lower(regexp_replace(has_errors, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('нет', 'no', '0', 'false') THEN FALSE END AS has_errors,
        CASE WHEN applicant_code IN ('', 'None') THEN NULL ELSE regexp_replace(applicant_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS applicant_code,
        CASE WHEN payment_status IN ('', 'None') THEN NULL ELSE regexp_replace(payment_status, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS payment_status,
        CASE WHEN applicant_name IN ('', 'None') THEN NULL ELSE regexp_replace(applicant_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS applicant_name,
        coalesce(CAST(try_strptime(regexp_replace(contract_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y') AS DATE), CAST(try_strptime(regexp_replace(contract_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y %H:%M:%S') AS DATE)) AS contract_date,
        CASE WHEN source IN ('', 'None') THEN NULL ELSE regexp_replace(source, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS source,
        CASE WHEN city IN ('', 'None') THEN NULL ELSE regexp_replace(city, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS city,
        CASE WHEN specialization IN ('', 'None') THEN NULL ELSE regexp_replace(specialization, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS specialization,
        CASE WHEN faculty IN ('', 'None') THEN NULL ELSE regexp_replace(faculty, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS faculty,
        CASE WHEN program_name IN ('', 'None') THEN NULL ELSE regexp_replace(program_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS program_name,
        nullif(regexp_extract(application_text, 'Заявление[\\s\\p{Z}\\x{85}]+([0-9]+-[0-9]+)', 1), '') AS application_id,
        CASE WHEN application_text IN ('', 'None') THEN NULL ELSE regexp_replace(application_text, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS application_text,
        CASE WHEN submission_type IN ('', 'None') THEN NULL ELSE regexp_replace(submission_type, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS submission_type,
        CASE WHEN payment_method IN ('', 'None') THEN NULL ELSE regexp_replace(payment_method, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS payment_method,
        TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(party_count, ' ', ''), ',', '.'), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS party_count,
        CASE WHEN customer_type IN ('', 'None') THEN NULL ELSE regexp_replace(customer_type, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS customer_type,
        CASE WHEN ip_status IN ('', 'None') THEN NULL ELSE regexp_replace(ip_status, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS ip_status,
        coalesce(CAST(try_strptime(regexp_replace(start_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y') AS DATE), CAST(try_strptime(regexp_replace(start_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y %H:%M:%S') AS DATE)) AS start_date,
        coalesce(CAST(try_strptime(regexp_replace(end_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y') AS DATE), CAST(try_strptime(regexp_replace(end_date, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '%d.%m.%Y %H:%M:%S') AS DATE)) AS end_date,
        CASE WHEN comments IN ('', 'None') THEN NULL ELSE regexp_replace(comments, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS comments,
        CASE WHEN responsible IN ('', 'None') THEN NULL ELSE regexp_replace(responsible, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS responsible,
        TRY_CAST(replace(regexp_replace(replace(discount_percent, ' ', ''), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS discount_percent,
        CASE WHEN link IN ('', 'None') THEN NULL ELSE regexp_replace(link, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS link,
        TRY_CAST(replace(regexp_replace(replace(semester_cost, ' ', ''), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS semester_cost,
        TRY_CAST(replace(regexp_replace(replace(total_sum, ' ', ''), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS total_sum,
        CASE WHEN customer_name IN ('', 'None') THEN NULL ELSE regexp_replace(customer_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS customer_name,
        CASE WHEN customer_email IN ('', 'None') THEN NULL ELSE regexp_replace(customer_email, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS customer_email,
        CASE WHEN email IN ('', 'None') THEN NULL ELSE regexp_replace(email, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS email,
        load_date, file_mtime, source_file, line_no
    FROM staged
)
SELECT code, contract_code, has_files, is_active, contract_index, has_errors, applicant_code, payment_status, applicant_name, contract_date, source, city, specialization, faculty, program_name, application_id, application_text, submission_type, payment_method, party_count, customer_type, ip_status, start_date, end_date, comments, responsible, discount_percent, link, semester_cost, total_sum, customer_name, customer_email, email
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY code ORDER BY load_date DESC, file_mtime DESC, source_file DESC, line_no DESC) AS k
    FROM typed
    WHERE code IS NOT NULL
)
WHERE k = 1
"""

# Reference SQL (DuckDB dialect) stating what dim_mag_criteria returns: the typed
# pairs above with normalised programme names, total lines dropped, numbered in
# (program_name, criteria_id) order.
DIM_CRITERIA_SQL = """
WITH ods AS (
""" + ODS_CRITERIA_SQL + """
), normalised AS (
    SELECT regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(program_name, '[\\s\\p{Z}\\x{85}]*/[\\s\\p{Z}\\x{85}]*[A-Za-z].*', ''),
                       '(?i)[\\s\\p{Z}\\x{85}]*\\(онлайн\\)', '', 'g'),
                   '(?i)[\\s\\p{Z}\\x{85}]*\\(online\\)', '', 'g'),
               '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS program_name,
           criteria_id
    FROM ods
), pairs AS (
    SELECT DISTINCT program_name, criteria_id
    FROM normalised
    WHERE program_name IS NOT NULL
      AND NOT regexp_matches(program_name, '(?i)^(всего|итого)([^\\pL\\pN_]|$)')
)
SELECT CAST(row_number() OVER (ORDER BY program_name, criteria_id NULLS FIRST) AS BIGINT) AS dim_criteria_id,
       program_name, criteria_id
FROM pairs
"""

# Reference SQL (DuckDB dialect) stating what dim_mag_admission_plans returns: the
# typed plan with normalised names, total lines dropped, the seats of the last raw
# name (binary order) per normalised name, numbered in name order.
DIM_ADMISSION_PLANS_SQL = """
WITH ods AS (
""" + ODS_ADMISSION_PLAN_SQL + """
), normalised AS (
    SELECT program_name AS raw_name,
           regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(program_name, '[\\s\\p{Z}\\x{85}]*/[\\s\\p{Z}\\x{85}]*[A-Za-z].*', ''),
                       '(?i)[\\s\\p{Z}\\x{85}]*\\(онлайн\\)', '', 'g'),
                   '(?i)[\\s\\p{Z}\\x{85}]*\\(online\\)', '', 'g'),
               '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS program_name,
           budget_seats, contract_seats
    FROM ods
), picked AS (
    SELECT program_name, budget_seats, contract_seats FROM (
        SELECT *, row_number() OVER (PARTITION BY program_name ORDER BY raw_name DESC) AS k
        FROM normalised
        WHERE program_name IS NOT NULL
          AND NOT regexp_matches(program_name, '(?i)^(всего|итого)([^\\pL\\pN_]|$)')
    )
    WHERE k = 1
)
SELECT CAST(row_number() OVER (ORDER BY program_name) AS BIGINT) AS plan_id, program_name, budget_seats, contract_seats
FROM picked
"""

# Reference SQL (DuckDB dialect) stating what dim_mag_applicants and
# dim_mag_programs return, numbered in key order as the jobs number them.
DIM_APPLICANTS_SQL = """
WITH ods AS (
""" + ODS_CONTRACTS_SQL + """
), picked AS (
    SELECT applicant_code, applicant_name AS full_name, email FROM (
        SELECT *, row_number() OVER (PARTITION BY applicant_code ORDER BY code DESC) AS k
        FROM ods
        WHERE applicant_code IS NOT NULL
    )
    WHERE k = 1
)
SELECT CAST(row_number() OVER (ORDER BY applicant_code) AS BIGINT) AS applicant_id, applicant_code, full_name, email
FROM picked
"""

_C11 = """regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace({c}, '[\\s\\p{{Z}}\\x{{85}}]*/[\\s\\p{{Z}}\\x{{85}}]*[A-Za-z].*', ''),
                       '(?i)[\\s\\p{{Z}}\\x{{85}}]*\\(онлайн\\)', '', 'g'),
                   '(?i)[\\s\\p{{Z}}\\x{{85}}]*\\(online\\)', '', 'g'),
               '^[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+$', '', 'g')"""

DIM_PROGRAMS_SQL = """
WITH con AS (
""" + ODS_CONTRACTS_SQL + """
), crit AS (
""" + ODS_CRITERIA_SQL + """
), plan AS (
""" + ODS_ADMISSION_PLAN_SQL + """
), stacked AS (
    SELECT """ + _C11.format(c="specialization") + """ AS program_name,
           program_name AS specialization, faculty, 0 AS src, code AS ord
    FROM con
    UNION ALL
    SELECT """ + _C11.format(c="program_name") + """, NULL, NULL, 1, NULL FROM crit
    UNION ALL
    SELECT """ + _C11.format(c="program_name") + """, NULL, NULL, 2, NULL FROM plan
), kept AS (
    SELECT * FROM stacked
    WHERE program_name IS NOT NULL
      AND (src = 0 OR NOT regexp_matches(program_name, '(?i)^(всего|итого)([^\\pL\\pN_]|$)'))
), picked AS (
    SELECT program_name, specialization, faculty FROM (
        SELECT *, row_number() OVER (PARTITION BY program_name ORDER BY src, ord NULLS FIRST) AS k FROM kept
    )
    WHERE k = 1
)
SELECT CAST(row_number() OVER (ORDER BY program_name) AS BIGINT) AS program_id, program_name, specialization, faculty
FROM picked
"""

# Reference SQL (DuckDB dialect) stating what fact_mag_contracts returns: the
# staged and typed contracts as above, the ODS row of each code on every day a
# new staged row arrives for it, and a version opened whenever a tracked column
# changes.
FACT_CONTRACTS_SQL = ODS_CONTRACTS_SQL[: ODS_CONTRACTS_SQL.index("\nSELECT code, contract_code")] + """
, states AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY code, load_date ORDER BY file_mtime DESC, source_file DESC, line_no DESC) AS k
        FROM typed
        WHERE code IS NOT NULL
    )
    WHERE k = 1
), named AS (
    SELECT * REPLACE (""" + _C11.format(c="specialization") + """ AS program_name)
    FROM states
), kept AS (
    SELECT * FROM named WHERE applicant_code IS NOT NULL AND program_name IS NOT NULL
), flagged AS (
    SELECT *,
           row_number() OVER w AS n,
           lag(payment_status) OVER w AS prev_status,
           lag(discount_percent) OVER w AS prev_discount,
           lag(semester_cost) OVER w AS prev_cost
    FROM kept
    WINDOW w AS (PARTITION BY code ORDER BY load_date)
), versions AS (
    SELECT * FROM flagged
    WHERE n = 1
       OR payment_status IS DISTINCT FROM prev_status
       OR discount_percent IS DISTINCT FROM prev_discount
       OR semester_cost IS DISTINCT FROM prev_cost
)
SELECT code AS ods_contract_code, applicant_code, program_name, application_id, contract_date, has_files, is_active,
       payment_status, discount_percent, semester_cost, total_sum, load_date, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY code ORDER BY load_date) AS valid_to,
       lead(load_date) OVER (PARTITION BY code ORDER BY load_date) IS NULL AS is_current
FROM versions
"""

# Reference SQL (DuckDB dialect) stating what mart_mag_contracts returns.
MART_CONTRACTS_SQL = """
WITH fact AS (
""" + FACT_CONTRACTS_SQL + """
), apps AS (
""" + DIM_APPLICANTS_SQL + """
), progs AS (
""" + DIM_PROGRAMS_SQL + """
)
SELECT f.ods_contract_code, f.application_id, f.applicant_code, a.full_name, a.email, p.program_name,
       p.specialization, p.faculty, f.payment_status, f.discount_percent, f.semester_cost, f.total_sum,
       f.has_files, f.is_active, f.valid_from, f.valid_to, f.is_current, f.load_date
FROM fact AS f
LEFT JOIN apps AS a ON f.applicant_code = a.applicant_code
LEFT JOIN progs AS p ON f.program_name = p.program_name
WHERE f.is_current
"""

# Reference SQL (DuckDB dialect) stating what mart_mag_contract_history returns.
MART_CONTRACT_HISTORY_SQL = """
WITH fact AS (
""" + FACT_CONTRACTS_SQL + """
), apps AS (
""" + DIM_APPLICANTS_SQL + """
), progs AS (
""" + DIM_PROGRAMS_SQL + """
)
SELECT f.ods_contract_code, f.application_id, f.applicant_code, a.full_name, p.program_name, p.specialization,
       p.faculty, f.payment_status, f.discount_percent, f.semester_cost, f.valid_from, f.valid_to, f.is_current,
       f.load_date,
       CAST(row_number() OVER (PARTITION BY f.ods_contract_code ORDER BY f.valid_from) AS INTEGER) AS version_num
FROM fact AS f
LEFT JOIN apps AS a ON f.applicant_code = a.applicant_code
LEFT JOIN progs AS p ON f.program_name = p.program_name
"""

# Reference SQL (DuckDB dialect) stating what fact_mag_schedules returns. A raw
# schedule code is staged once, so each schedule has one state; it enters the
# history on the first day its applicant is in the applicant dimension (the
# first day a contract state carries that applicant), never before its own day.
_CONTRACT_STATES_SQL = ODS_CONTRACTS_SQL[: ODS_CONTRACTS_SQL.index("\nSELECT code, contract_code")] + """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY code, load_date ORDER BY file_mtime DESC, source_file DESC, line_no DESC) AS k
    FROM typed
    WHERE code IS NOT NULL
)
WHERE k = 1
"""

FACT_SCHEDULES_SQL = """
WITH contract_states AS (
""" + _CONTRACT_STATES_SQL + """
), first_days AS (
    SELECT applicant_code, min(load_date) AS first_day
    FROM contract_states
    WHERE applicant_code IS NOT NULL
    GROUP BY applicant_code
), schedules AS (
""" + ODS_SCHEDULES_SQL.replace("\nFROM staged\n", ",\n    load_date\nFROM staged\n") + """
), entered AS (
    SELECT s.*, greatest(s.load_date, f.first_day) AS day
    FROM schedules AS s
    JOIN first_days AS f ON s.applicant_code = f.applicant_code
)
SELECT schedule_code, applicant_code, owner, discount_value, payment_status,
       day AS load_date, day AS valid_from, CAST(NULL AS DATE) AS valid_to, TRUE AS is_current
FROM entered
"""

# Reference SQL (DuckDB dialect) stating what fact_mag_payments returns: the ODS
# row of each payment id on every day a new staged row arrives for it; a state
# enters the history on the first day its applicant is in the applicant
# dimension (never before its own day, dropped if superseded by then), and a
# version opens whenever the amount changes.
FACT_PAYMENTS_SQL = """
WITH contract_states AS (
""" + _CONTRACT_STATES_SQL + """
), first_days AS (
    SELECT applicant_code, min(load_date) AS first_day
    FROM contract_states
    WHERE applicant_code IS NOT NULL
    GROUP BY applicant_code
), states AS (
""" + ODS_PAYMENTS_SQL[: ODS_PAYMENTS_SQL.index("\nSELECT payment_id, deletion_mark")] + """
SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY payment_id, load_date ORDER BY file_mtime DESC, source_file DESC, line_no DESC) AS k
    FROM typed
    WHERE payment_id IS NOT NULL
)
WHERE k = 1
), with_next AS (
    SELECT *, lead(load_date) OVER (PARTITION BY payment_id ORDER BY load_date) AS next_day FROM states
), gated AS (
    SELECT p.*, greatest(p.load_date, f.first_day) AS day
    FROM with_next AS p
    JOIN first_days AS f ON p.applicant_code = f.applicant_code
    WHERE p.next_day IS NULL OR greatest(p.load_date, f.first_day) < p.next_day
), flagged AS (
    SELECT *,
           row_number() OVER w AS n,
           lag(payment_amount) OVER w AS prev_amount
    FROM gated
    WINDOW w AS (PARTITION BY payment_id ORDER BY day)
), versions AS (
    SELECT * FROM flagged WHERE n = 1 OR payment_amount IS DISTINCT FROM prev_amount
)
SELECT CAST(payment_id AS VARCHAR) AS payment_id, applicant_code, contract_code, payment_date, payment_amount,
       payment_name, has_security_payment, day AS load_date, day AS valid_from,
       lead(day) OVER (PARTITION BY payment_id ORDER BY day) AS valid_to,
       lead(day) OVER (PARTITION BY payment_id ORDER BY day) IS NULL AS is_current
FROM versions
"""

# Reference SQL (DuckDB dialect) stating what mart_mag_payments returns.
MART_PAYMENTS_SQL = """
WITH pay AS (
""" + FACT_PAYMENTS_SQL + """
), con AS (
""" + FACT_CONTRACTS_SQL + """
), apps AS (
""" + DIM_APPLICANTS_SQL + """
), progs AS (
""" + DIM_PROGRAMS_SQL + """
)
SELECT p.payment_id, p.contract_code, p.applicant_code, a.full_name, g.program_name, g.specialization,
       p.payment_date, p.payment_amount, p.payment_name, p.has_security_payment,
       c.payment_status AS contract_status, c.discount_percent AS contract_discount,
       p.valid_from, p.valid_to, p.is_current, p.load_date
FROM pay AS p
LEFT JOIN apps AS a ON p.applicant_code = a.applicant_code
LEFT JOIN (SELECT * FROM con WHERE is_current) AS c ON p.contract_code = c.ods_contract_code
LEFT JOIN progs AS g ON c.program_name = g.program_name
WHERE p.is_current
"""
