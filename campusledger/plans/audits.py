"""Integrity and data-quality audits of the landing exports and the master warehouse.

Audits return violations or counts as DataFrames instead of failing a load.
Every audit aggregates before it joins, so a hot key (one applicant holding a
large share of receipts, one repeated export key) is reduced map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger import functions as C
from campusledger.operators.dedup import SOURCE_ORDER, order_struct
from campusledger.plans import master
from campusledger.sources.landing import read_table

LINEAGE_ONLY = ("line_no", "source_file", "file_mtime")

# Raw natural key of each landing table that has one.
RAW_KEYS = {
    "bak_applications": "id",
    "bak_scores": "nomer",
    "bak_contracts": "dogovor",
    "mag_contracts": "contract_code",
    "mag_schedules": "schedule_code",
    "mag_payments": "payment_id",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw keys repeated within one load day (NULL keys form one group), per table."""
    out = []
    for table, key in RAW_KEYS.items():
        df = read_table(spark, tables_dir, table)
        business = [c for c in df.columns if c not in LINEAGE_ONLY and c not in (key, "load_date")]
        per_row = df.groupBy("load_date", key, *business).agg(F.count("*").alias("_n"))
        per_key = per_row.groupBy("load_date", key).agg(
            F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows")
        )
        out.append(
            per_key.where(F.col("rows") > 1).select(
                F.lit(table).alias("table_name"), "load_date", F.col(key).cast("string").alias("key_value"),
                F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
            )
        )
    return _union(out)


def _cleansed_keys(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, list[Column]]]:
    """Per landing table: the rows and the cleansed ODS key expression(s)."""
    def t(name):
        return read_table(spark, tables_dir, name)

    return {
        "bak_applications": (t("bak_applications"), [C.normalize_application_id("id")]),
        "bak_scores": (t("bak_scores"), [C.sanitized_text("nomer", 50)]),
        "bak_contracts": (t("bak_contracts"), [C.sanitized_text("dogovor", 50)]),
        "bak_criteria": (t("bak_criteria"), [C.sanitized_text("scep", 50)]),
        "mag_contracts": (t("mag_contracts"), [C.sentinel_text("contract_code")]),
        "mag_schedules": (t("mag_schedules"), [F.col("schedule_code")]),
        "mag_payments": (t("mag_payments"), [C.truncated_int("payment_id")]),
        "mag_criteria": (t("mag_criteria"), [C.sentinel_text("program_name"), C.truncated_int("criteria_id")]),
        "mag_plan": (t("mag_plan"), [C.sentinel_text("program_name")]),
    }


def rejected_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing table and day: rows read, rows with a NULL cleansed key, rows repeating a key.

    A repeated row is a non-NULL key already seen earlier in source order. It
    is counted as (non-NULL rows of the day) - (keys whose first occurrence is
    that day), so no per-key window is needed.
    """
    out = []
    for table, (df, key_exprs) in _cleansed_keys(spark, tables_dir).items():
        keyed = df.select(*SOURCE_ORDER, *[k.alias(f"_k{i}") for i, k in enumerate(key_exprs)])
        kcols = [f"_k{i}" for i in range(len(key_exprs))]
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in kcols])
        per_day = keyed.groupBy("load_date").agg(
            F.count("*").alias("rows_read"),
            F.count_if(null_key).alias("null_key"),
            F.count_if(~null_key).alias("_nonnull"),
        )
        firsts = (
            keyed.where(~null_key)
            .groupBy(*kcols)
            .agg(F.min(order_struct(SOURCE_ORDER)).alias("_first"))
            .groupBy(F.col("_first.load_date").alias("load_date"))
            .agg(F.count("*").alias("_firsts"))
        )
        j = per_day.join(firsts, "load_date", "left")
        out.append(
            j.select(
                F.lit(table).alias("table_name"), "load_date", "rows_read", "null_key",
                (F.col("_nonnull") - F.coalesce("_firsts", F.lit(0))).alias("repeated_key"),
            )
        )
    return _union(out).select("table_name", "load_date", *[F.col(c).cast("bigint") for c in ("rows_read", "null_key", "repeated_key")])


def _typed_rules() -> dict[str, list[tuple[str, Column]]]:
    """Typed (non-text) columns of each landing table and their parsing rule."""
    def mdec(c):
        return C.locale_decimal(c, 18, 4, unicode_spaces=False)

    return {
        "bak_applications": [("priority", C.whole_int("priority"))],
        "bak_scores": [
            ("priority", C.whole_int("priority")),
            ("score_without_vi", C.whole_int("score_without_vi")),
            ("all_vi_passed", C.bachelor_boolean("all_vi_passed")),
            *[(f"rank{i}", C.locale_decimal(f"rank{i}", 10, 4, unicode_spaces=True)) for i in range(1, 14)],
        ],
        "bak_contracts": [
            ("priority", C.whole_int("priority")),
            ("ege", C.whole_int("ege")),
            ("individual_achievements", C.whole_int("individual_achievements")),
            ("total", C.locale_decimal("total", 14, 2, unicode_spaces=True)),
        ],
        "mag_contracts": [
            ("has_files", C.master_boolean("has_files")),
            ("is_active", C.truncated_int("is_active")),
            ("has_errors", C.master_boolean("has_errors")),
            ("contract_date", C.dayfirst_date("contract_date")),
            ("party_count", C.truncated_int("party_count")),
            ("start_date", C.dayfirst_date("start_date")),
            ("end_date", C.dayfirst_date("end_date")),
            ("discount_percent", mdec("discount_percent")),
            ("semester_cost", mdec("semester_cost")),
            ("total_sum", mdec("total_sum")),
        ],
        "mag_schedules": [
            ("semester_cost", mdec("semester_cost")),
            ("discount_value", mdec("discount_value")),
            ("discount_percent", mdec("discount_percent")),
        ],
        "mag_payments": [
            ("payment_id", C.truncated_int("payment_id")),
            ("deletion_mark", C.master_boolean("deletion_mark")),
            ("payment_date_upload", C.dayfirst_date("payment_date_upload")),
            ("payment_amount", mdec("payment_amount")),
            ("has_security_payment", C.master_boolean("has_security_payment")),
            ("payment_date", C.dayfirst_date("payment_date")),
        ],
    }


def unparsable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank raw values that the typed cleansing turns into NULL, per table, column and day.

    Each table is scanned once: the per-column "bad" flags are summed per day,
    and only the small aggregated result is unpivoted.
    """
    out = []
    for table, rules in _typed_rules().items():
        df = read_table(spark, tables_dir, table)
        sums = [
            F.count_if(~C.is_blank(col) & typed.isNull()).alias(col) for col, typed in rules
        ]
        per_day = df.groupBy("load_date").agg(F.count("*").alias("_rows"), *sums)
        names = [col for col, _ in rules]
        stacked = per_day.select(
            "load_date", F.col("_rows").alias("total"),
            F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("bad")) for n in names])),
        )
        out.append(stacked.where(F.col("bad") > 0).select(F.lit(table).alias("table_name"), "column_name", "load_date", "bad", "total"))
    return _union(out).select("table_name", "column_name", "load_date", F.col("bad").cast("bigint"), F.col("total").cast("bigint"))


def _orphans(relation: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    refs = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("rows"))
    keys = parent.select(F.col(parent_key).alias("key_value")).distinct()
    return refs.join(keys, "key_value", "left_anti").select(
        F.lit(relation).alias("relation"), F.col("key_value").cast("string"), F.col("rows").cast("bigint")
    )


@master.typing_once("contracts", "schedules", "payments")
def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan references of the master warehouse; NULL references pass."""
    apps = master.dim_applicants(spark, tables_dir)
    progs = master.dim_programs(spark, tables_dir)
    pays = master.ods_payments(spark, tables_dir)
    return _union([
        _orphans("schedule_applicant", master.ods_schedules(spark, tables_dir), "applicant_code", apps, "applicant_code"),
        _orphans("payment_applicant", pays, "applicant_code", apps, "applicant_code"),
        _orphans("payment_contract", pays, "contract_code", master.ods_contracts(spark, tables_dir), "code"),
        _orphans("plan_program", master.dim_admission_plans(spark, tables_dir), "program_name", progs, "program_name"),
        _orphans("criteria_program", master.dim_criteria(spark, tables_dir), "program_name", progs, "program_name"),
    ])


def _layer_counts(name: str, layer: str, df: DataFrame, keys: list[str], versioned: bool) -> DataFrame:
    all_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    key_val = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    aggs = [
        F.count("*").alias("rows"),
        F.count_distinct(F.when(all_keys, key_val)).alias("distinct_keys"),
    ]
    if versioned:
        aggs += [F.count_if(F.col("is_current")).alias("current_rows"), F.count_if(~F.col("is_current")).alias("closed_rows")]
    else:
        aggs += [F.lit(None).cast("bigint").alias("current_rows"), F.lit(None).cast("bigint").alias("closed_rows")]
    return df.agg(*aggs).select(
        F.lit(name).alias("table_name"), F.lit(layer).alias("layer"),
        *[F.col(c).cast("bigint") for c in ("rows", "distinct_keys", "current_rows", "closed_rows")],
    )


@master.typing_once("contracts", "schedules", "payments")
def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, key and version counts of every staging, ODS and DDS table of the master warehouse."""
    s, d = spark, tables_dir
    parts = [
        _layer_counts("stg_mag_contracts", "stg", master.staged(s, d, "contracts"), ["contract_code"], False),
        _layer_counts("stg_mag_schedules", "stg", master.staged(s, d, "schedules"), ["schedule_code"], False),
        _layer_counts("stg_mag_payments", "stg", master.staged(s, d, "payments"), ["payment_id"], False),
        _layer_counts("stg_mag_criteria", "stg", master.staged(s, d, "criteria"), ["program_name", "criteria_id"], False),
        _layer_counts("stg_mag_plan", "stg", master.staged(s, d, "plan"), ["program_name"], False),
        _layer_counts("ods_mag_contracts", "ods", master.ods_contracts(s, d), ["code"], False),
        _layer_counts("ods_mag_schedules", "ods", master.ods_schedules(s, d), ["schedule_code"], False),
        _layer_counts("ods_mag_payments", "ods", master.ods_payments(s, d), ["payment_id"], False),
        _layer_counts("ods_mag_criteria", "ods", master.ods_criteria(s, d), ["program_name", "criteria_id"], False),
        _layer_counts("ods_mag_admission_plan", "ods", master.ods_plan(s, d), ["program_name"], False),
        _layer_counts("dim_mag_applicants", "dds", master.dim_applicants(s, d), ["applicant_code"], False),
        _layer_counts("dim_mag_programs", "dds", master.dim_programs(s, d), ["program_name"], False),
        _layer_counts("dim_mag_criteria", "dds", master.dim_criteria(s, d), ["program_name", "criteria_id"], False),
        _layer_counts("dim_mag_admission_plans", "dds", master.dim_admission_plans(s, d), ["program_name"], False),
        _layer_counts("fact_mag_contracts", "dds", master.fact_contracts(s, d), ["ods_contract_code"], True),
        _layer_counts("fact_mag_schedules", "dds", master.fact_schedules(s, d), ["schedule_code"], True),
        _layer_counts("fact_mag_payments", "dds", master.fact_payments(s, d), ["payment_id"], True),
    ]
    return _union(parts)


# Reference SQL (DuckDB dialect, landing tables registered as views by name)
# stating what check_keys returns; the tests compare the Spark job with it.
REPEATED_RAW_KEYS_SQL = """
WITH per_row AS (
    SELECT 'bak_applications' AS table_name, load_date, id AS key_value, n
    FROM (SELECT * EXCLUDE (line_no, source_file, file_mtime), count(*) AS n FROM bak_applications GROUP BY ALL)
    UNION ALL
    SELECT 'bak_scores', load_date, nomer, n
    FROM (SELECT * EXCLUDE (line_no, source_file, file_mtime), count(*) AS n FROM bak_scores GROUP BY ALL)
    UNION ALL
    SELECT 'bak_contracts', load_date, dogovor, n
    FROM (SELECT * EXCLUDE (line_no, source_file, file_mtime), count(*) AS n FROM bak_contracts GROUP BY ALL)
    UNION ALL
    SELECT 'mag_contracts', load_date, contract_code, n
    FROM (SELECT * EXCLUDE (line_no, source_file, file_mtime), count(*) AS n FROM mag_contracts GROUP BY ALL)
    UNION ALL
    SELECT 'mag_schedules', load_date, schedule_code, n
    FROM (SELECT * EXCLUDE (line_no, source_file, file_mtime), count(*) AS n FROM mag_schedules GROUP BY ALL)
    UNION ALL
    SELECT 'mag_payments', load_date, payment_id, n
    FROM (SELECT * EXCLUDE (line_no, source_file, file_mtime), count(*) AS n FROM mag_payments GROUP BY ALL)
)
SELECT table_name, load_date, key_value, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM per_row
GROUP BY table_name, load_date, key_value
HAVING sum(n) > 1
"""


# Reference SQL (DuckDB dialect, landing tables registered as views) stating what
# rejected_rows_report returns; the tests compare the Spark job with it.
REJECTED_ROWS_SQL = """
WITH keyed AS (
    SELECT 'bak_applications' AS table_name, load_date, file_mtime, source_file, line_no,
           CASE WHEN regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') IS NULL OR regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') IN ('', 'nan', 'None') THEN NULL WHEN starts_with(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '00-') AND regexp_full_match(substring(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), 4), '[0-9]+') THEN '00-' || lpad(regexp_replace(substring(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), 4), '^0+([0-9])', '\\1'), CAST(greatest(9, length(regexp_replace(substring(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), 4), '^0+([0-9])', '\\1'))) AS INTEGER), '0') WHEN starts_with(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '00-') THEN regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') WHEN regexp_full_match(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trunc(TRY_CAST(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS BIGINT) IS NOT NULL THEN '00-' || printf('%09d', TRY_CAST(trunc(TRY_CAST(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS BIGINT)) ELSE regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM bak_applications
    UNION ALL
    SELECT 'bak_scores' AS table_name, load_date, file_mtime, source_file, line_no,
           CASE WHEN regexp_replace(nomer, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(nomer, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM bak_scores
    UNION ALL
    SELECT 'bak_contracts' AS table_name, load_date, file_mtime, source_file, line_no,
           CASE WHEN regexp_replace(dogovor, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(dogovor, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM bak_contracts
    UNION ALL
    SELECT 'bak_criteria' AS table_name, load_date, file_mtime, source_file, line_no,
           CASE WHEN regexp_replace(scep, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(scep, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM bak_criteria
    UNION ALL
    SELECT 'mag_contracts' AS table_name, load_date, file_mtime, source_file, line_no,
           CASE WHEN contract_code IN ('', 'None') THEN NULL ELSE regexp_replace(contract_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM mag_contracts
    UNION ALL
    SELECT 'mag_schedules' AS table_name, load_date, file_mtime, source_file, line_no,
           schedule_code AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM mag_schedules
    UNION ALL
    SELECT 'mag_payments' AS table_name, load_date, file_mtime, source_file, line_no,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(payment_id, ' ', ''), ',', '.'), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM mag_payments
    UNION ALL
    SELECT 'mag_criteria' AS table_name, load_date, file_mtime, source_file, line_no,
           CASE WHEN program_name IN ('', 'None') THEN NULL ELSE regexp_replace(program_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS k0, TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(criteria_id, ' ', ''), ',', '.'), '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS INTEGER) AS k1, 2 AS nkeys
    FROM mag_criteria
    UNION ALL
    SELECT 'mag_plan' AS table_name, load_date, file_mtime, source_file, line_no,
           CASE WHEN program_name IN ('', 'None') THEN NULL ELSE regexp_replace(program_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END AS k0, CAST(NULL AS VARCHAR) AS k1, 1 AS nkeys
    FROM mag_plan
), flagged AS (
    SELECT *,
           k0 IS NULL OR (nkeys = 2 AND k1 IS NULL) AS null_key,
           row_number() OVER (
               PARTITION BY table_name, k0, k1 ORDER BY load_date, file_mtime, source_file, line_no) AS seen
    FROM keyed
)
SELECT table_name, load_date,
       CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE null_key) AS BIGINT) AS null_key,
       CAST(count(*) FILTER (WHERE NOT null_key AND seen > 1) AS BIGINT) AS repeated_key
FROM flagged
GROUP BY table_name, load_date
"""
