"""Master daily report: plan versus actual per programme on a fixed template.

The template (``report_template``: ``row_num``, ``name``) lists the report rows
in display order; labels imply a tree: the grand total (``ИТОГО``), study forms,
fields of study (``Направление подготовки …``) and programme leaves. Leaves are
matched to the ODS plan, criteria and contracts through a normalised match
key; subtotals sum the leaves of their field, form, or all leaves.

Scale notes: contracts are first aggregated per (match key, applicant) and
receipts per applicant, so an applicant with a huge number of receipts or
contracts contributes one pre-aggregated row to each join. The template is a
fixed-size table; it is broadcast and the subtotal windows run over
template-sized data only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusledger import functions as C
from campusledger.operators.dedup import keep_last
from campusledger.operators import scd2
from campusledger.plans import master
from campusledger.session import scratch_path, stored
from campusledger.sources.landing import read_table
from campusledger.sources.store import TableStore

# Report date of the stored report this module computes by default.
REPORT_DATE = "2025-08-19"

# Labels that drive the template tree.
TOTAL_WORD = "итого"
STUDY_FORMS = ("Очное обучение", "Очно-заочное обучение")
FIELD_PREFIX = "Направление подготовки"
UNPAID = "Не оплачен"
LOAN_WORD = "кредит"
MATERNITY_WORDS = "материнский капитал"

METRICS = ("plan_seats", "signed", "paid", "revenue", "by_loan", "by_maternity_capital", "discounted")


# ---------------------------------------------------------------- template tree


def classify_template(template: DataFrame) -> DataFrame:
    """Template rows with an all-digit number: level and the running section ids.

    level 0 = grand total, 1 = study form, 2 = field of study, 3 = leaf;
    grp_form / grp_dir count the level 0-1 / 0-2 rows up to and including the row.
    """
    num = C.strip("row_num")
    rows = template.where(num.rlike(r"^[0-9]+$")).select(num.cast("int").alias("row_num"), "name")
    name = F.col("name")
    level = (
        F.when(F.lower(name).contains(TOTAL_WORD), 0)
        .when(name.isin(*STUDY_FORMS), 1)
        .when(name.startswith(FIELD_PREFIX), 2)
        .otherwise(3)
    )
    # The template is a fixed-size layout table, so ordering it in one window is bounded.
    running = Window.orderBy("row_num").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("level", level.cast("int"))
        .withColumn("grp_form", F.sum(F.when(F.col("level") <= 1, 1).otherwise(0)).over(running).cast("int"))
        .withColumn("grp_dir", F.sum(F.when(F.col("level") <= 2, 1).otherwise(0)).over(running).cast("int"))
    )


def classify_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_template(read_table(spark, tables_dir, "report_template"))


# ---------------------------------------------------------------- name keys


def _name_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    tpl = read_table(spark, tables_dir, "report_template").select(F.lit("report_template").alias("source"), F.col("name"))
    plan = read_table(spark, tables_dir, "mag_plan").select(
        F.lit("mag_plan").alias("source"), C.sentinel_text("program_name").alias("name")
    )
    crit = read_table(spark, tables_dir, "mag_criteria").select(
        F.lit("mag_criteria").alias("source"), C.sentinel_text("program_name").alias("name")
    )
    con = read_table(spark, tables_dir, "mag_contracts").select(
        F.lit("mag_contracts").alias("source"), C.sentinel_text("specialization").alias("name")
    )
    return tpl.unionByName(plan).unionByName(crit).unionByName(con).where(F.col("name").isNotNull()).distinct()


def normalize_match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report join key of every distinct programme name per source."""
    return _name_sources(spark, tables_dir).select("source", "name", C.match_key("name").alias("match_key"))


def normalize_program_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised master programme names and the total-line flag per source."""
    src = _name_sources(spark, tables_dir).where(F.col("source") != "report_template")
    norm = C.normalize_program_name("name")
    return src.select("source", "name", norm.alias("normalized"), C.is_total_line(norm).alias("is_total"))


# ---------------------------------------------------------------- previous report


def previous_counts(history: DataFrame, report_date: str | Column) -> DataFrame:
    """Signed counts per label of the latest stored report strictly before ``report_date``."""
    d = F.lit(report_date).cast("date") if isinstance(report_date, str) else report_date
    earlier = history.where(F.col("report_date") < d)
    latest = earlier.agg(F.max("report_date").alias("_p"))
    rows = earlier.join(latest, F.col("report_date") == F.col("_p"), "left_semi")
    cleaned = C.delete_whitespace("signed", unicode=True)
    signed = F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("bigint"))
    per_name = rows.groupBy("name", "report_date").agg(
        F.max_by(F.coalesce(signed, F.lit(0)), F.struct(C.strip("row_num").try_cast("int"), "row_num")).alias("signed_prev")
    )
    return per_name.select("name", "report_date", F.col("signed_prev").cast("bigint"))


def previous_report_counts(spark: SparkSession, tables_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return previous_counts(read_table(spark, tables_dir, "report_history"), report_date)


# ---------------------------------------------------------------- leaf metrics

# What the report needs of a contract; the rest, long comments included, is not read.
REPORT_CONTRACT_COLUMNS = ["specialization", "applicant_code", "is_active", "payment_status", "payment_method"]


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("int")


def contract_flags(contracts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per contract row: match key, applicant and the 0/1 report flags."""
    signed = F.col("is_active") == 2
    method = F.lower(F.col("payment_method"))
    return contracts.select(
        *(extra or []),
        C.match_key("specialization").alias("match_key"),
        "applicant_code",
        _flag(signed).alias("signed"),
        _flag(F.col("payment_status") != UNPAID).alias("paid"),
        _flag(signed & method.contains(LOAN_WORD)).alias("by_loan"),
        _flag(signed & method.contains(MATERNITY_WORDS)).alias("by_maternity_capital"),
    )


def leaf_metrics(contracts: DataFrame, payments: DataFrame, schedules: DataFrame, plan: DataFrame, criteria: DataFrame,
                 extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Metrics per match key (and optional extra keys such as a report date).

    ``contracts``/``payments``/``schedules``/``plan``/``criteria`` are ODS-shaped;
    ``extra_keys`` columns must be present in all of them.
    """
    ek = list(extra_keys)
    per_app = contract_flags(contracts, ek).groupBy(*ek, "match_key", "applicant_code").agg(
        *[F.sum(c).alias(c) for c in ("signed", "paid", "by_loan", "by_maternity_capital")]
    )
    pays = payments.groupBy(*ek, "applicant_code").agg(F.sum("payment_amount").alias("_paysum"))
    disc = (
        schedules.where(F.coalesce(F.col("discount_percent"), F.lit(0)) > 0)
        .select(*ek, F.col("reg_number").alias("applicant_code"))
        .distinct()
        .withColumn("_disc", F.lit(1))
    )
    j = per_app.join(pays, [*ek, "applicant_code"], "left").join(disc, [*ek, "applicant_code"], "left")
    signed = F.col("signed")
    contract_part = j.groupBy(*ek, "match_key").agg(
        F.sum("signed").alias("signed"),
        F.sum("paid").alias("paid"),
        F.sum(signed * F.coalesce(F.col("_paysum"), F.lit(0))).cast("decimal(38,4)").alias("revenue"),
        F.sum("by_loan").alias("by_loan"),
        F.sum("by_maternity_capital").alias("by_maternity_capital"),
        F.sum(F.when(F.col("_disc") == 1, signed).otherwise(0)).alias("discounted"),
    )
    plan_part = plan.groupBy(*ek, C.match_key("program_name").alias("match_key")).agg(
        F.max("contract_seats").alias("plan_seats")
    )
    crit_part = criteria.groupBy(*ek, C.match_key("program_name").alias("match_key")).agg(
        F.max("criteria_id").alias("criterion")
    )
    return contract_part.join(plan_part, [*ek, "match_key"], "full").join(crit_part, [*ek, "match_key"], "full")


# ---------------------------------------------------------------- report assembly


def assemble(tree: DataFrame, leaves: DataFrame, prev: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Place leaf metrics on the template, add subtotals, previous counts and row numbers.

    ``tree`` is ``classify_template`` output (optionally with ``extra_keys``),
    ``leaves`` comes from ``leaf_metrics``, ``prev`` holds (extra keys, name, signed_prev).
    """
    ek = list(extra_keys)
    t = tree.withColumn("match_key", C.match_key("name"))
    leaf_rows = t.where(F.col("level") == 3).join(leaves, [*ek, "match_key"], "left")
    leaf_vals = leaf_rows.select(
        *ek, "row_num", "name", "grp_form", "grp_dir",
        *[F.col(m) for m in METRICS], F.col("criterion"),
    )
    sums = [F.sum(m).alias(m) for m in METRICS]
    by_dir = leaf_vals.groupBy(*ek, "grp_dir").agg(*sums)
    by_form = leaf_vals.groupBy(*ek, "grp_form").agg(*sums)
    group_keys = ek or ["_all"]
    if not ek:
        leaf_vals = leaf_vals.withColumn("_all", F.lit(1))
        t = t.withColumn("_all", F.lit(1))
    total = leaf_vals.groupBy(*group_keys).agg(*sums)

    def renamed(df, suffix):
        return df.select(*[F.col(c).alias(c + suffix) if c in METRICS else F.col(c) for c in df.columns])

    # numbers may repeat in the template, so a leaf is found by its number and name
    leaf = ["row_num", "name"]
    j = t.join(leaf_vals.select(*ek, *leaf, *[F.col(m).alias(m + "_l") for m in METRICS], "criterion"), [*ek, *leaf], "left")
    j = j.join(renamed(by_dir, "_d"), [*ek, "grp_dir"], "left").join(renamed(by_form, "_f"), [*ek, "grp_form"], "left")
    j = j.join(renamed(total, "_t"), group_keys, "left")

    def pick(m):
        return (
            F.when(F.col("level") == 3, F.col(m + "_l"))
            .when(F.col("level") == 2, F.col(m + "_d"))
            .when(F.col("level") == 1, F.col(m + "_f"))
            .otherwise(F.col(m + "_t"))
        )

    zero_dec = F.lit(0).cast("decimal(38,4)")
    valued = j.select(
        *ek, "row_num", "name", "level",
        F.coalesce(pick("plan_seats"), F.lit(0)).cast("bigint").alias("plan_seats"),
        F.when(F.col("level") == 3, F.col("criterion")).cast("int").alias("criterion"),
        F.coalesce(pick("signed"), F.lit(0)).cast("bigint").alias("signed"),
        F.coalesce(pick("paid"), F.lit(0)).cast("bigint").alias("paid"),
        F.coalesce(pick("revenue"), zero_dec).cast("decimal(38,4)").alias("revenue"),
        F.coalesce(pick("by_loan"), F.lit(0)).cast("bigint").alias("by_loan"),
        F.coalesce(pick("by_maternity_capital"), F.lit(0)).cast("bigint").alias("by_maternity_capital"),
        F.coalesce(pick("discounted"), F.lit(0)).cast("bigint").alias("discounted"),
    )
    valued = valued.join(prev.select(*ek, "name", "signed_prev"), [*ek, "name"], "left").withColumn(
        "signed_prev", F.coalesce("signed_prev", F.lit(0)).cast("bigint")
    )
    kept = valued.where(F.col("name").isNotNull() & (C.strip("name") != ""))
    w = Window.partitionBy(*ek).orderBy("row_num", "name") if ek else Window.orderBy("row_num", "name")
    return kept.select(
        *ek,
        F.row_number().over(w).cast("int").alias("row_no"),
        "name", "level", "plan_seats", "criterion", "signed", "signed_prev",
        (F.col("signed") - F.col("signed_prev")).alias("signed_delta"),
        "paid", "revenue", "by_loan", "by_maternity_capital", "discounted",
    )


def daily_report(spark: SparkSession, tables_dir: str, report_date: str = REPORT_DATE, upto: str | None = None) -> DataFrame:
    """The report of ``report_date`` over the ODS of all landing rows up to that day, or up to another one."""
    d = F.lit(upto or report_date).cast("date")

    def upto(df):
        return df.where(F.col("load_date") <= d)

    con = keep_last(upto(master.typed_staged_contracts(spark, tables_dir)), ["code"], columns=REPORT_CONTRACT_COLUMNS)
    pay = keep_last(upto(master.typed_staged_payments(spark, tables_dir)), ["payment_id"], columns=["applicant_code", "payment_amount"])
    sch = keep_last(upto(master.typed_staged_schedules(spark, tables_dir)), ["schedule_code"], columns=["reg_number", "discount_percent"])
    plan = keep_last(upto(master.typed_staged_plan(spark, tables_dir)), ["program_name"])
    crit = master.type_criteria(upto(master.staged(spark, tables_dir, "criteria"))).select("program_name", "criteria_id").distinct()
    # a row for each programme, which all subtotals read
    leaves = stored(leaf_metrics(con, pay, sch, plan, crit), "leaves")
    tree = F.broadcast(classify_report_rows(spark, tables_dir))
    prev = previous_report_counts(spark, tables_dir, report_date)
    return assemble(tree, leaves, prev)


def report_export(spark: SparkSession, tables_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    """Export-ready report rows: numeric order, integer values, total/group/leaf class."""
    r = daily_report(spark, tables_dir, report_date)
    row_class = F.when(F.col("level") == 0, "total").when(F.col("level").isin(1, 2), "group").otherwise("leaf")
    return r.select(
        "row_no", "name", row_class.alias("row_class"), "plan_seats", "criterion", "signed", "signed_prev",
        "signed_delta", "paid", F.round("revenue", 0).cast("bigint").alias("revenue"), "by_loan",
        "by_maternity_capital", "discounted",
    ).orderBy("row_no")


# Text columns of the stored history of reports.
HISTORY_COLUMNS = ("report_date", "row_num", "name", "signed")


def start_history(store: TableStore, history: DataFrame) -> None:
    """Take over the reports stored so far, with their text as it is."""
    dates = [(row.report_date,) for row in history.select("report_date").distinct().collect()]
    if dates:
        rows = history.select(*HISTORY_COLUMNS).repartition("report_date")
        store.commit(store.write("report_history", rows, by=["report_date"], replaced=dates))


def write_report(store: TableStore, report: DataFrame, report_date: str) -> None:
    """Store the report of a day and its signed counts in the history, in place of what both hold of that day.

    Both change together, and other days keep their rows. ``report`` comes from
    :func:`daily_report`.
    """
    day = F.lit(report_date).cast("date").alias("report_date")
    whole = store.write("daily_reports", report.select("*", day), by=["report_date"], replaced=[(report_date,)])
    counts = store.read_written(whole).select(
        day, F.col("row_no").cast("string").alias("row_num"), "name", F.col("signed").cast("string").alias("signed")
    )
    store.commit(whole, store.write("report_history", counts, by=["report_date"], replaced=[(report_date,)]))


def daily_report_history_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history after the report of a past day, and twice that of the latest, were written into it."""
    store = TableStore(spark, scratch_path(spark, "reports"))
    start_history(store, read_table(spark, tables_dir, "report_history"))
    for day in ("2025-08-13", REPORT_DATE, REPORT_DATE):
        write_report(store, daily_report(spark, tables_dir, day, upto=REPORT_DATE), day)
    return store.read("report_history")


def write_export(export: DataFrame, path: str) -> None:
    """One delimited file per report date (the export is template-sized)."""
    export.coalesce(1).write.mode("overwrite").option("header", True).option("sep", ";").csv(path)


# ---------------------------------------------------------------- series of daily reports


def load_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct load days over the master landing tables (one row per day)."""
    days = None
    for t in ("mag_contracts", "mag_schedules", "mag_payments", "mag_criteria", "mag_plan"):
        d = read_table(spark, tables_dir, t).select(F.col("load_date").alias("report_date")).distinct()
        days = d if days is None else days.unionByName(d)
    return days.distinct()


def _changes(states: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What each new state of a key adds (``sign`` 1) and what the one before it takes away (-1), by ``report_date``."""
    now, before = F.struct(*columns), F.lag(F.struct(*columns)).over(Window.partitionBy(key).orderBy("day"))
    both = F.array(F.struct("now.*", F.lit(1).alias("sign")), F.when(F.col("before").isNotNull(), F.struct("before.*", F.lit(-1).alias("sign"))))
    moves = states.select(F.col("day").alias("report_date"), now.alias("now"), before.alias("before"))
    return moves.select("report_date", F.explode(both).alias("m")).where(F.col("m").isNotNull()).select("report_date", "m.*")


def _daily_changes(contracts: DataFrame, payments: DataFrame, schedules: DataFrame) -> DataFrame:
    """How much each metric of a match key rises or falls on each day.

    Revenue and discounts multiply an applicant's signed contracts by the state of
    their receipts and schedules. All are summed up to one row for each match key,
    applicant and day with a change, and running sums over those days give both
    factors; nobody is repeated on days without a change.
    """
    counts, sign = ("signed", "paid"), F.col("sign")
    flags = _changes(contract_flags(contracts, ["code", "day"]), "code", ["match_key", "applicant_code", *counts])
    flags = flags.groupBy("match_key", "applicant_code", "report_date").agg(*(F.sum(F.col(c) * sign).alias(c) for c in counts))
    amount = F.coalesce("payment_amount", F.lit(0).cast("decimal(18,4)")) * sign
    money = _changes(payments, "payment_id", ["applicant_code", "payment_amount"]).groupBy("applicant_code", "report_date").agg(
        F.sum(amount).cast("decimal(38,4)").alias("receipts")
    )
    discounts = _changes(schedules, "schedule_code", ["reg_number", "discount_percent"]).where("discount_percent > 0").groupBy(
        F.col("reg_number").alias("applicant_code"), "report_date").agg(F.sum(sign).alias("discounts"))
    factors = money.unionByName(discounts, allowMissingColumns=True)
    holders = flags.where("signed <> 0").select("match_key", "applicant_code").distinct()
    events = flags.unionByName(holders.join(factors, "applicant_code"), allowMissingColumns=True)
    events = events.groupBy("match_key", "applicant_code", "report_date").agg(
        *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in (*counts, "receipts", "discounts"))
    )
    days = Window.partitionBy("match_key", "applicant_code").orderBy("report_date")
    so_far = lambda c: F.sum(c).over(days)
    events = events.withColumns({
        "revenue": (so_far("signed") * so_far("receipts")).cast("decimal(38,4)"),
        "discounted": F.when(so_far("discounts") > 0, so_far("signed")).otherwise(0),
    })
    rise = lambda c: (F.col(c) - F.coalesce(F.lag(c).over(days), F.lit(0))).alias(c)
    events = events.select("match_key", "report_date", *counts, rise("revenue"), rise("discounted"))
    return events.groupBy("match_key", "report_date").agg(*(F.sum(c).alias(c) for c in (*counts, "revenue", "discounted")))


def daily_report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of every load day, each over the ODS as of that day.

    Contracts, receipts and schedules count by their changes from day to day, which
    are then summed up along the days for each programme of the template. Only the
    template and the admission plan, both of fixed size, are repeated for every day.
    Each day's ``signed_prev`` comes from this series' own report of the load day before.
    """
    calendar = load_days(spark, tables_dir)
    tree = _by_day(classify_report_rows(spark, tables_dir), calendar)
    changes = _daily_changes(
        master.contract_states(spark, tables_dir),
        scd2.last_state_per_day(master.typed_staged_payments(spark, tables_dir), ["payment_id"]),
        scd2.last_state_per_day(master.typed_staged_schedules(spark, tables_dir), ["schedule_code"]),
    )
    plan = scd2.last_state_per_day(master.typed_staged_plan(spark, tables_dir), ["program_name"])
    plan = plan.withColumn("until", F.lead("day").over(Window.partitionBy("program_name").orderBy("day")))
    planned = _by_day(plan, calendar).where("report_date >= day and (until is null or report_date < until)")
    seats = planned.groupBy("report_date", C.match_key("program_name").alias("match_key")).agg(F.max("contract_seats").alias("plan_seats"))
    keys = tree.where("level = 3").select("report_date", C.match_key("name").alias("match_key")).distinct()
    upto = Window.partitionBy("match_key").orderBy("report_date")
    leaves = keys.join(changes, ["report_date", "match_key"], "left").join(seats, ["report_date", "match_key"], "left").select(
        "report_date", "match_key", "plan_seats", *(F.sum(c).over(upto).alias(c) for c in ("signed", "paid", "revenue", "discounted")),
        *(F.lit(None).cast("bigint").alias(c) for c in ("by_loan", "by_maternity_capital")), F.lit(None).cast("int").alias("criterion"),
    )
    no_prev = spark.createDataFrame([], "report_date date, name string, signed_prev bigint")
    current = stored(assemble(tree, stored(leaves, "leaves"), no_prev, extra_keys=("report_date",)), "series")
    # previous load day of every report day (calendar-sized window)
    prev_day = calendar.select(
        "report_date", F.lag("report_date").over(Window.orderBy("report_date")).alias("_prev_day")
    )
    signed_by_name = current.groupBy("report_date", "name").agg(F.max_by("signed", "row_no").alias("_prev_signed"))
    prev = prev_day.join(
        signed_by_name.withColumnRenamed("report_date", "_prev_day"), "_prev_day", "inner"
    ).select("report_date", "name", F.col("_prev_signed").alias("signed_prev2"))
    out = current.drop("signed_prev", "signed_delta").join(prev, ["report_date", "name"], "left").withColumn(
        "signed_prev", F.coalesce("signed_prev2", F.lit(0)).cast("bigint")
    )
    return out.select(
        "report_date", "row_no", "name", "level", "plan_seats", "signed", "signed_prev",
        (F.col("signed") - F.col("signed_prev")).alias("signed_delta"), "paid", "revenue",
    )


def _by_day(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of a fixed-size table repeated for every report day."""
    days = calendar.agg(F.collect_list("report_date").alias("_days")).withColumn("_all", F.lit(1))
    return rows.withColumn("_all", F.lit(1)).join(F.broadcast(days), "_all").select(F.explode("_days").alias("report_date"), *rows.columns)


# Reference SQL (DuckDB dialect, report_history registered as a view) stating
# what previous_report_counts returns for the default report date.
PREVIOUS_REPORT_COUNTS_SQL = """
WITH earlier AS (
    SELECT * FROM report_history WHERE report_date < DATE '2025-08-19'
), latest AS (
    SELECT * FROM earlier WHERE report_date = (SELECT max(report_date) FROM earlier)
), parsed AS (
    SELECT name, report_date, row_num,
           regexp_replace(signed, '[\\s\\x{00A0}\\x{2007}\\x{202F}]', '', 'g') AS digits,
           TRY_CAST(trim(row_num) AS INTEGER) AS row_no
    FROM latest
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY row_no DESC NULLS LAST, row_num DESC NULLS LAST) AS pick
    FROM parsed
)
SELECT name, report_date,
       CAST(coalesce(CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END, 0) AS BIGINT)
           AS signed_prev
FROM ranked
WHERE pick = 1
"""

# Reference SQL (DuckDB dialect, report_template registered as a view) stating
# what classify_report_rows returns.
TEMPLATE_TREE_SQL = """
WITH numbered AS (
    SELECT CAST(regexp_replace(row_num, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')
                AS INTEGER) AS row_num,
           name
    FROM report_template
    WHERE regexp_full_match(
        regexp_replace(row_num, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[0-9]+')
), levelled AS (
    SELECT row_num, name,
           CASE WHEN contains(lower(name), 'итого') THEN 0
                WHEN name IN ('Очное обучение', 'Очно-заочное обучение') THEN 1
                WHEN starts_with(name, 'Направление подготовки') THEN 2
                ELSE 3
           END AS level
    FROM numbered
)
SELECT row_num, name, level,
       CAST(sum(CASE WHEN level <= 1 THEN 1 ELSE 0 END) OVER (
           ORDER BY row_num RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS grp_form,
       CAST(sum(CASE WHEN level <= 2 THEN 1 ELSE 0 END) OVER (
           ORDER BY row_num RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS grp_dir
FROM levelled
"""

# Reference SQL (DuckDB dialect, tables registered as views) stating what
# normalize_match_key and normalize_program_name return.
_NAME_SOURCES_SQL = """
WITH cleansed AS (
    SELECT 'report_template' AS source, name FROM report_template
    UNION ALL
    SELECT 'mag_plan', CASE WHEN program_name IN ('', 'None') THEN NULL ELSE regexp_replace(program_name,
        '^[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END
    FROM mag_plan
    UNION ALL
    SELECT 'mag_criteria', CASE WHEN program_name IN ('', 'None') THEN NULL ELSE regexp_replace(program_name,
        '^[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END
    FROM mag_criteria
    UNION ALL
    SELECT 'mag_contracts', CASE WHEN specialization IN ('', 'None') THEN NULL ELSE regexp_replace(specialization,
        '^[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') END
    FROM mag_contracts
), names AS (
    SELECT DISTINCT source, name FROM cleansed WHERE name IS NOT NULL
)
"""

MATCH_KEYS_SQL = _NAME_SOURCES_SQL + """
SELECT source, name,
       lower(regexp_replace(
           regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(name, '(?s)[\\s\\p{Z}\\x{0B}\\x{85}]*/.*$', ''),
                       '(?s)[\\s\\p{Z}\\x{0B}\\x{85}]*\\(.*\\)', ''),
                   '^[0-9.]+[\\s\\p{Z}\\x{0B}\\x{85}]*', ''),
               '[\\s\\p{Z}\\x{0B}\\x{85}]+', ' ', 'g'),
           '^[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) AS match_key
FROM names
"""

PROGRAM_NAMES_SQL = _NAME_SOURCES_SQL + """
, normalised AS (
    SELECT source, name,
           regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(name, '[\\s\\p{Z}\\x{0B}\\x{85}]*/[\\s\\p{Z}\\x{0B}\\x{85}]*[A-Za-z].*', ''),
                       '(?i)[\\s\\p{Z}\\x{0B}\\x{85}]*\\(онлайн\\)', '', 'g'),
                   '(?i)[\\s\\p{Z}\\x{0B}\\x{85}]*\\(online\\)', '', 'g'),
               '^[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS normalized
    FROM names
    WHERE source <> 'report_template'
)
SELECT source, name, normalized,
       coalesce(regexp_matches(normalized, '(?i)^(всего|итого)([^\\pL\\pN_]|$)'), FALSE) AS is_total
FROM normalised
"""
