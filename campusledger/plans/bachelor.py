"""Bachelor admissions warehouse: staging -> typed ODS -> harmonised star schema -> marts.

Landing tables: ``bak_applications``, ``bak_scores``, ``bak_contracts``,
``bak_criteria``.

Staging is insert-if-absent on the exact raw key. ODS tables cleanse and type
the staged rows and keep the *first* staged row per cleansed key. Programme
and specialization names are harmonised by one-hop fuzzy canonicalisation
pooled over the three ODS tables before the star schema is built. Because
the ODS keeps the first row per key, a key's ODS row never changes after it
first appears, so each SCD2 fact holds one open version per key starting on
the key's first load day.

The query entry points at the end of the module take ``(spark, tables_dir)``
and return a lazy DataFrame.
"""

from __future__ import annotations

from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusledger import functions as C
from campusledger.operators import fuzzy
from campusledger.operators.dedup import (
    SOURCE_ORDER,
    drop_empty_rows,
    insert_if_absent,
    keep_first,
    keep_last,
    union_sources,
)
from campusledger.operators.joins import join_checked
from campusledger.operators.keys import sequential_ids
from campusledger.session import materialize
from campusledger.sources.landing import StoredTables, read_table, stored_as

LINEAGE = list(SOURCE_ORDER)

# Known payment statuses that cleansed statuses are snapped to, and the cutoff.
PAYMENT_STATUSES = ("Оплачен по квитанциям", "Ожидает оплаты", "Оплачен", "Оплачен частично")
STATUS_CUTOFF = 0.75
# Cutoff of the one-hop programme / specialization canonicalisation.
NAME_CUTOFF = 0.88
# Imputed contract dates fall in [2025-06-20, 2025-06-20 + 45 days).
IMPUTE_START = "2025-06-20"
IMPUTE_DAYS = 45

RANKS = [f"rank{i}" for i in range(1, 14)]
# Ranked choices spread into columns by the enriched contracts mart.
MAX_PRIORITIES = 20


def _t(c: str, cap: int | None = None):
    return C.sanitized_text(c, cap).alias(c)


# ---------------------------------------------------------------- ODS


def _staged(spark: SparkSession, tables_dir: str, table: str, raw_key: str) -> DataFrame:
    df = read_table(spark, tables_dir, table)
    if table == "bak_criteria":
        df = drop_empty_rows(df, ["scep", "direction", "program_name", "criteria_value"])
    return insert_if_absent(df, [raw_key])


def type_applications(rows: DataFrame) -> DataFrame:
    """Typed application rows that have an id."""
    return rows.select(
        C.normalize_application_id("id").alias("app_id"),
        _t("full_name"), _t("code_applicant", 50), _t("city", 100), _t("specialization"), _t("program"),
        C.whole_int("priority").alias("priority"),
        _t("reg_number", 50), _t("uniq_code"), _t("sspvo_status"),
        *LINEAGE,
    ).where(F.col("app_id").isNotNull())


@stored_as("ods_bak_applications", lineage=True)
def ods_applications(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    out = keep_first(type_applications(_staged(spark, tables_dir, "bak_applications", "id")), ["app_id"])
    return out if with_lineage else out.drop(*LINEAGE)


def type_scores(rows: DataFrame) -> DataFrame:
    """Typed exam rows that have a record number."""
    return rows.select(
        _t("nomer", 50), _t("full_name"), _t("code_applicant", 50), _t("city", 100), _t("specialization"),
        _t("program"),
        C.whole_int("priority").alias("priority"),
        C.whole_int("score_without_vi").alias("score_without_vi"),
        C.bachelor_boolean("all_vi_passed").alias("all_vi_passed"),
        *[C.locale_decimal(r, 10, 4, unicode_spaces=True).alias(r) for r in RANKS],
        *LINEAGE,
    ).where(F.col("nomer").isNotNull())


@stored_as("ods_bak_scores", lineage=True)
def ods_scores(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    out = keep_first(type_scores(_staged(spark, tables_dir, "bak_scores", "nomer")), ["nomer"])
    return out if with_lineage else out.drop(*LINEAGE)


def status_snapping(values: DataFrame, col: str = "cleansed") -> DataFrame:
    """Snap distinct cleansed statuses to the known vocabulary (adds best, score, snapped)."""
    return fuzzy.snap_to_vocabulary(values, col, PAYMENT_STATUSES, STATUS_CUTOFF)


CONTRACT_COLUMNS = (
    "dogovor", "contract_date", "date_imputed", "full_name", "code_applicant", "uniq_code", "city",
    "specialization", "program", "id_application", "priority", "admission_plan", "payment_status", "name_parent",
    "number_parent", "bvi", "ege", "individual_achievements", "total",
)


def type_contracts(rows: DataFrame) -> DataFrame:
    """Typed contract rows that have a number; :func:`complete_contracts` does the rest for those that are kept."""
    return rows.select(
        _t("dogovor", 50), "contract_date", _t("full_name"), _t("code_applicant", 50), _t("uniq_code"),
        _t("city", 100), _t("specialization"), _t("program"),
        C.normalize_application_id("id_application").alias("id_application"),
        C.whole_int("priority").alias("priority"), _t("admission_plan", 100),
        C.sanitized_text("payment_status").alias("payment_status"),
        _t("name_parent"), _t("number_parent", 50), _t("bvi", 50),
        C.whole_int("ege").alias("ege"), C.whole_int("individual_achievements").alias("individual_achievements"),
        C.locale_decimal("total", 14, 2, unicode_spaces=True).alias("total"),
        *LINEAGE,
    ).where(F.col("dogovor").isNotNull())


def complete_contracts(contracts: DataFrame) -> DataFrame:
    """Dates parsed or imputed, and payment statuses snapped to the known ones."""
    parsed = C.free_form_date("contract_date")
    dated = contracts.withColumn("date_imputed", parsed.isNull()).withColumn(
        "contract_date", F.coalesce(parsed, C.imputed_day("dogovor", IMPUTE_START, IMPUTE_DAYS))
    )
    statuses = status_snapping(
        dated.select(F.col("payment_status").alias("cleansed")).where(F.col("cleansed").isNotNull()).distinct()
    ).select(F.col("cleansed").alias("_st"), F.col("snapped").alias("_snapped"))
    snapped = join_checked(dated, statuses, F.col("payment_status") == F.col("_st"), "left")
    return snapped.withColumn("payment_status", F.col("_snapped")).drop("_st", "_snapped")


@stored_as("ods_bak_contracts", lineage=True)
def ods_contracts(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    first = keep_first(type_contracts(_staged(spark, tables_dir, "bak_contracts", "dogovor")), ["dogovor"])
    out = complete_contracts(first).select(*CONTRACT_COLUMNS, *LINEAGE)
    return out if with_lineage else out.drop(*LINEAGE)


@stored_as("ods_bak_criteria", lineage=True)
def ods_criteria(spark: SparkSession, tables_dir: str, with_lineage: bool = False) -> DataFrame:
    st = _staged(spark, tables_dir, "bak_criteria", "scep")
    typed = st.select(
        _t("scep", 50), _t("direction"), _t("program_name"), _t("criteria_value"), *LINEAGE
    ).where(F.col("scep").isNotNull())
    out = keep_first(typed, ["scep"])
    return out if with_lineage else out.drop(*LINEAGE)


# ---------------------------------------------------------------- harmonisation


def program_canonical_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hop canonical programme names of bachelor applications (value, rows, canonical)."""
    counts = fuzzy.value_counts(ods_applications(spark, tables_dir), "program")
    return fuzzy.canonicalize(counts, "value", "rows", NAME_CUTOFF)


def harmonization_map(apps: DataFrame, scores: DataFrame, contracts: DataFrame) -> DataFrame:
    """Canonical programme and specialization names pooled over the three ODS tables.

    Both fields are counted in one pass over the three tables; the counts (one
    row per distinct name) are materialised once and each field is
    canonicalised on its own slice of them.
    """
    fields = ("program", "specialization")
    pooled = None
    for t in (apps, scores, contracts):
        part = t.select(*fields)
        pooled = part if pooled is None else pooled.unionByName(part)
    cells = pooled.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("c")
    ).select("c.*")
    counts = materialize(
        cells.where(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count("*").alias("rows"))
    )
    maps = []
    for field in fields:
        m = fuzzy.canonicalize(counts.where(F.col("field") == field).select("value", "rows"), "value", "rows", NAME_CUTOFF)
        maps.append(m.select(F.lit(field).alias("field"), "value", "rows", "canonical"))
    return maps[0].unionByName(maps[1])


def harmonize(df: DataFrame, mapping: DataFrame) -> DataFrame:
    for field in ("program", "specialization"):
        m = mapping.where(F.col("field") == field)
        df = fuzzy.apply_mapping(df, field, m)
    return df


class BachelorOds:
    """The four ODS tables plus the harmonised versions used by the star schema, each computed when first used."""

    def __init__(self, spark: SparkSession, tables_dir: str | StoredTables):
        self.spark, self.tables_dir = spark, tables_dir

    def _once(self, table: str, job) -> DataFrame:
        """An ODS table that many parts of the star read: from the store, or computed once and checkpointed."""
        rows = job(self.spark, self.tables_dir, with_lineage=True)
        return rows if isinstance(self.tables_dir, StoredTables) and table in self.tables_dir.visible else materialize(rows)

    @cached_property
    def apps(self) -> DataFrame:
        return self._once("ods_bak_applications", ods_applications)

    @cached_property
    def scores(self) -> DataFrame:
        return self._once("ods_bak_scores", ods_scores)

    @cached_property
    def contracts(self) -> DataFrame:
        return self._once("ods_bak_contracts", ods_contracts)

    @cached_property
    def criteria(self) -> DataFrame:
        return ods_criteria(self.spark, self.tables_dir)

    @cached_property
    def mapping(self) -> DataFrame:
        # one row per distinct name: computed once, read by every harmonised table
        return materialize(harmonization_map(self.apps, self.scores, self.contracts))

    @cached_property
    def h_apps(self) -> DataFrame:
        return harmonize(self.apps, self.mapping)

    @cached_property
    def h_scores(self) -> DataFrame:
        return harmonize(self.scores, self.mapping)

    @cached_property
    def h_contracts(self) -> DataFrame:
        return harmonize(self.contracts, self.mapping)


# ---------------------------------------------------------------- dimensions


def dim_applicants_from(ods: BachelorOds) -> DataFrame:
    cols = ["code_applicant", "full_name", "city", "uniq_code"]
    scores = ods.scores.withColumn("uniq_code", F.lit(None).cast("string"))
    stacked = union_sources([t.select(*cols, *LINEAGE) for t in (ods.apps, scores, ods.contracts)], "_src")
    stacked = stacked.where(F.col("code_applicant").isNotNull())
    last = keep_last(stacked, ["code_applicant"], ["_src", *LINEAGE]).select(*cols)
    return sequential_ids(last, ["code_applicant"], "applicant_id").select("applicant_id", *cols)


def dim_programs_from(ods: BachelorOds) -> DataFrame:
    cols = ["program", "specialization", "city"]
    triples = (
        ods.h_apps.select(*cols).unionByName(ods.h_scores.select(*cols)).unionByName(ods.h_contracts.select(*cols))
    )
    distinct = triples.where(F.col("program").isNotNull()).distinct()
    return sequential_ids(distinct, cols, "program_id").select("program_id", *cols)


def dim_criteria_from(ods: BachelorOds, programs: DataFrame) -> DataFrame:
    first_ids = programs.groupBy("program").agg(F.min("program_id").alias("program_id"))
    attached = ods.criteria.join(first_ids, ods.criteria["program_name"] == first_ids["program"], "inner")
    base = attached.select("program_id", "scep", "direction", "criteria_value")
    return sequential_ids(base, ["scep"], "criteria_id").select("criteria_id", "program_id", "scep", "direction", "criteria_value")


def dropped_criteria_from(ods: BachelorOds, programs: DataFrame) -> DataFrame:
    """Criteria whose programme name matches no programme (not loaded)."""
    names = programs.select(F.col("program").alias("program_name")).distinct()
    return ods.criteria.join(names, "program_name", "left_anti")


def ambiguous_program_names(programs: DataFrame) -> DataFrame:
    """Programme names carried by several programme ids."""
    return programs.groupBy("program").agg(F.count("*").alias("ids")).where(F.col("ids") > 1)


# ---------------------------------------------------------------- facts


def _resolve(h: DataFrame, applicants: DataFrame, programs: DataFrame) -> DataFrame:
    """Attach applicant_id and program_id; NULL matches NULL in the programme triple."""
    a = applicants.select(F.col("code_applicant").alias("_code"), "applicant_id")
    p = programs.select(
        F.col("program_id"), F.col("program").alias("_p"), F.col("specialization").alias("_s"), F.col("city").alias("_c")
    )
    j = h.join(a, F.col("code_applicant") == F.col("_code"), "inner")
    cond = (
        F.col("program").eqNullSafe(F.col("_p"))
        & F.col("specialization").eqNullSafe(F.col("_s"))
        & F.col("city").eqNullSafe(F.col("_c"))
    )
    return j.join(p, cond, "inner").drop("_code", "_p", "_s", "_c")


def _open_versions(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("valid_from", F.col("load_date"))
        .withColumn("valid_to", F.lit(None).cast("date"))
        .withColumn("is_current", F.lit(True))
    )


VERSION = ["valid_from", "valid_to", "is_current"]


def _stored_in_star(table: str):
    """A table of the star that comes from the store if it is there."""

    def mark(build):
        @wraps(build)
        def read_or_build(star: BachelorStar) -> DataFrame:
            return stored_as(table)(lambda *_: build(star))(star.ods.spark, star.ods.tables_dir)

        return read_or_build

    return mark


class BachelorStar:
    """Dimensions and SCD2 facts of one warehouse run, each computed when first used."""

    def __init__(self, spark: SparkSession, tables_dir: str | StoredTables):
        self.ods = BachelorOds(spark, tables_dir)

    @cached_property
    @_stored_in_star("dim_bak_applicants")
    def applicants(self) -> DataFrame:
        return dim_applicants_from(self.ods)

    @cached_property
    @_stored_in_star("dim_bak_programs")
    def programs(self) -> DataFrame:
        return dim_programs_from(self.ods)

    @_stored_in_star("fact_bak_applications")
    def fact_applications(self) -> DataFrame:
        r = _open_versions(_resolve(self.ods.h_apps, self.applicants, self.programs))
        return r.select("app_id", "applicant_id", "program_id", "sspvo_status", "priority", "reg_number", "uniq_code", *VERSION)

    @_stored_in_star("fact_bak_scores")
    def fact_scores(self) -> DataFrame:
        r = _open_versions(_resolve(self.ods.h_scores, self.applicants, self.programs))
        return r.select(
            "nomer", "applicant_id", "program_id", "rank2", "rank3", "rank4", "rank5", "rank6", "priority",
            "score_without_vi", "all_vi_passed", "rank1", "rank7", "rank8", "rank9", "rank10", "rank11", "rank12",
            "rank13", *VERSION,
        )

    @_stored_in_star("fact_bak_contracts")
    def fact_contracts(self) -> DataFrame:
        r = _open_versions(_resolve(self.ods.h_contracts, self.applicants, self.programs))
        return r.select(
            "dogovor", "applicant_id", "program_id", "payment_status", "total", "contract_date", "id_application",
            "priority", "admission_plan", "name_parent", "number_parent", "bvi", "ege", "individual_achievements",
            "uniq_code", *VERSION,
        )

    def _with_dims(self, fact: DataFrame) -> DataFrame:
        a = self.applicants.select("applicant_id", "code_applicant", "full_name", "city")
        p = self.programs.select("program_id", "program", "specialization", F.col("city").alias("program_city"))
        return fact.join(a, "applicant_id").join(p, "program_id")

    def mart_applications(self) -> DataFrame:
        j = self._with_dims(self.fact_applications().where("is_current"))
        return j.select(
            "app_id", "code_applicant", "full_name", "city", "program", "specialization", "priority", "sspvo_status",
            "reg_number", F.col("valid_from").alias("load_date"),
        )

    def mart_contracts(self) -> DataFrame:
        j = self._with_dims(self.fact_contracts().where("is_current"))
        return j.select(
            "dogovor", "contract_date", "code_applicant", "full_name", "city", "program", "specialization", "priority",
            "payment_status", "admission_plan", "ege", "bvi", "individual_achievements", "total", "name_parent",
            "number_parent", F.col("valid_from").alias("load_date"),
        )

    def mart_scores(self) -> DataFrame:
        j = self._with_dims(self.fact_scores().where("is_current"))
        return j.select(
            "nomer", "code_applicant", "full_name", "city", "program", "specialization", "priority",
            "score_without_vi", "all_vi_passed", "rank1", "rank2", "rank3", "rank4", "rank5", "rank6", "rank13",
            F.col("valid_from").alias("load_date"),
        )

    def mart_payment_summary(self) -> DataFrame:
        p = self.programs.select("program_id", "program", "specialization", "city")
        j = self.fact_contracts().where("is_current").join(p, "program_id")
        return j.groupBy("program", "specialization", "city", "payment_status").agg(
            F.count("*").alias("contracts"), F.sum("total").alias("total_sum"), F.avg("total").alias("avg_sum")
        )

    def mart_admission_stats(self) -> DataFrame:
        apps = self.fact_applications().where("is_current").groupBy("program_id").agg(
            F.count_distinct("applicant_id").alias("applicants")
        )
        cons = self.fact_contracts().where("is_current").groupBy("program_id").agg(F.count("*").alias("contracts"))
        sc = self.fact_scores().where("is_current").groupBy("program_id").agg(
            F.min("rank2").alias("best_rank2"), F.max("rank2").alias("worst_rank2"), F.avg("rank2").alias("_avg")
        )
        j = self.programs.join(apps, "program_id", "left").join(cons, "program_id", "left").join(sc, "program_id", "left")
        return j.select(
            "program", "specialization", "city",
            F.coalesce("applicants", F.lit(0)).cast("bigint").alias("applicants"),
            F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
            "best_rank2", "worst_rank2",
            F.round("_avg", 2).cast("decimal(12,2)").alias("avg_rank2"),
        )

    def mart_contract_history(self) -> DataFrame:
        a = self.applicants.select("applicant_id", "code_applicant", "full_name")
        p = self.programs.select("program_id", "program")
        j = self.fact_contracts().join(a, "applicant_id").join(p, "program_id")
        return j.select(
            "dogovor", "contract_date", "code_applicant", "full_name", "program", "payment_status", "total",
            "valid_from", "valid_to", "is_current",
        ).orderBy("dogovor", "valid_from")


    def mart_enriched_students(self) -> DataFrame:
        """Each current contract with the applicant's ranked choices as wide columns.

        Choices are the applicant's current applications with priority 1..20, and
        those beyond as one array, ``further_choices``,
        each with its programme city, specialization and programme, the exam
        sum (rank2 of the score row at the same applicant, programme and
        priority) and the payment status of the contract at that position. They
        are grouped by the applicant's numeric unique code; every cell is an
        independent maximum, so two rows at one priority may mix their cells.
        The contract row is repeated for each current application matching it
        at (applicant, programme, priority).
        """
        key = ["applicant_id", "program_id", "priority"]
        # the applicant's unique code comes from the applicant dimension
        apps = self.fact_applications().where("is_current").drop("uniq_code")
        cons = self.fact_contracts().where("is_current").drop("uniq_code")
        scores = self.fact_scores().where("is_current").select(*key, F.col("rank2").alias("sum_points"))
        a = self.applicants.select("applicant_id", "uniq_code")
        p = self.programs.select("program_id", "city", "specialization", "program")
        details = (
            apps.join(a.where(F.col("uniq_code").isNotNull()), "applicant_id")
            .join(p, "program_id")
            .join(cons.select(*key, "payment_status"), key, "left")
            .join(scores, key, "left")
            .select(C.numeric_code("uniq_code").alias("u_code"), F.col("priority").alias("prio"),
                    "city", "specialization", "program", "sum_points", "payment_status")
        )
        measures = [("city", "city"), ("spec", "specialization"), ("prog", "program"),
                    ("score", "sum_points"), ("pay_status", "payment_status")]
        # several rows may meet at one priority; each cell takes its own maximum
        details = details.where(F.col("u_code").isNotNull()).groupBy("u_code", "prio").agg(
            *(F.max(source).alias(source) for _, source in measures)
        )
        cells = [
            F.max(F.when(F.col("prio") == i, F.col(src))).alias(f"{name}_p{i}")
            for i in range(1, MAX_PRIORITIES + 1)
            for name, src in measures
        ]
        further = F.struct("prio", *[F.col(src).alias(name) for name, src in measures])
        cells.append(F.array_sort(F.collect_list(F.when(F.col("prio") > MAX_PRIORITIES, further))).alias("further_choices"))
        pivot = details.groupBy("u_code").agg(*cells)
        base_a = self.applicants.select("applicant_id", "full_name", "code_applicant", "uniq_code")
        base = (
            cons.join(base_a, "applicant_id")
            .join(p, "program_id")
            .join(apps.select(*key, F.col("app_id").alias("_app_id")), key, "left")
        )
        enriched = base.join(pivot, C.numeric_code(F.col("uniq_code")) == pivot["u_code"], "left")
        return enriched.select(
            "dogovor", "contract_date", "full_name", "code_applicant", "uniq_code", "city", "program",
            "specialization", "priority", C.display_application_id("_app_id").alias("id_application"),
            "admission_plan", "payment_status", "name_parent", "number_parent", "bvi", "ege",
            "individual_achievements", "total",
            *[f"{name}_p{i}" for i in range(1, MAX_PRIORITIES + 1) for name, _ in measures],
            F.coalesce("further_choices", F.array()).alias("further_choices"),
        )


# ---------------------------------------------------------------- query entry points


def fuzzy_canonicalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programme names of applications mapped to a strictly more frequent near-identical name."""
    return program_canonical_map(spark, tables_dir)


def fuzzy_harmonize_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programme and specialization mapping pooled over applications, scores and contracts."""
    return BachelorOds(spark, tables_dir).mapping


def fuzzy_snap_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw payment status, its cleansed form, best known status and score."""
    raw = read_table(spark, tables_dir, "bak_contracts").select(F.col("payment_status").alias("raw")).distinct()
    cleansed = raw.withColumn("cleansed", C.sanitized_text("raw")).where(F.col("cleansed").isNotNull())
    return status_snapping(cleansed).select("raw", "cleansed", "best", "score", "snapped")


def normalize_application_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How raw application ids collapse to normalised ids (NULL raw id included)."""
    raw = read_table(spark, tables_dir, "bak_applications")
    counted = raw.groupBy(F.col("id").alias("raw_id")).agg(F.count("*").alias("rows"))
    return counted.select("raw_id", C.normalize_application_id("raw_id").alias("app_id"), "rows")


def dim_bak_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).applicants


def dim_bak_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).programs


def dim_bak_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = BachelorStar(spark, tables_dir)
    return dim_criteria_from(star.ods, star.programs)


def dropped_bak_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = BachelorStar(spark, tables_dir)
    return dropped_criteria_from(star.ods, star.programs)


def agg_first_ambiguous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ambiguous_program_names(BachelorStar(spark, tables_dir).programs)


def fact_bak_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).fact_applications()


def fact_bak_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).fact_scores()


def fact_bak_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).fact_contracts()


def mart_bak_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).mart_applications()


def mart_bak_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).mart_contracts()


def mart_bak_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).mart_scores()


def mart_bak_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).mart_payment_summary()


def mart_bak_admission_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).mart_admission_stats()


def mart_bak_contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BachelorStar(spark, tables_dir).mart_contract_history()


def mart_bak_enriched_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contracts with the applicant's 20 ranked choices as columns."""
    return BachelorStar(spark, tables_dir).mart_enriched_students()


# Reference SQL (DuckDB dialect, bak_criteria registered as a view) stating what
# ods_bak_criteria returns; the tests compare the Spark job with it.
ODS_CRITERIA_SQL = """
WITH nonempty AS (
    SELECT * FROM bak_criteria
    WHERE scep IS NOT NULL OR direction IS NOT NULL OR program_name IS NOT NULL OR criteria_value IS NOT NULL
), staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY scep ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM nonempty
        WHERE scep IS NOT NULL
    )
    WHERE k = 1
), typed AS (
    SELECT
        CASE WHEN regexp_replace(scep, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(scep, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS scep,
        CASE WHEN regexp_replace(direction, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(direction, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS direction,
        CASE WHEN regexp_replace(program_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(program_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS program_name,
        CASE WHEN regexp_replace(criteria_value, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(criteria_value, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS criteria_value,
        load_date, file_mtime, source_file, line_no
    FROM staged
)
SELECT scep, direction, program_name, criteria_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY scep ORDER BY load_date, file_mtime, source_file, line_no) AS k
    FROM typed
    WHERE scep IS NOT NULL
)
WHERE k = 1
"""


# Reference SQL (DuckDB dialect, bak_scores registered as a view) stating what
# ods_bak_scores returns; the tests compare the Spark job with it.
ODS_SCORES_SQL = """
WITH staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY nomer ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM bak_scores
        WHERE nomer IS NOT NULL
    )
    WHERE k = 1
), typed AS (
    SELECT
        CASE WHEN regexp_replace(nomer, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(nomer, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS nomer,
        CASE WHEN regexp_replace(full_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(full_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS full_name,
        CASE WHEN regexp_replace(code_applicant, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(code_applicant, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS code_applicant,
        CASE WHEN regexp_replace(city, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(city, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 100) END AS city,
        CASE WHEN regexp_replace(specialization, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(specialization, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS specialization,
        CASE WHEN regexp_replace(program, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(program, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS program,
        CASE WHEN TRY_CAST(regexp_replace(priority, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10)) = floor(TRY_CAST(regexp_replace(priority, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(regexp_replace(priority, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10)) AS INTEGER) END AS priority,
        CASE WHEN TRY_CAST(regexp_replace(score_without_vi, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10)) = floor(TRY_CAST(regexp_replace(score_without_vi, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(regexp_replace(score_without_vi, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10)) AS INTEGER) END AS score_without_vi,
        CASE WHEN lower(regexp_replace(all_vi_passed, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('да', 'yes', '1') THEN TRUE WHEN lower(regexp_replace(all_vi_passed, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g')) IN ('нет', 'no', '0') THEN FALSE END AS all_vi_passed,
        TRY_CAST(replace(regexp_replace(rank1, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank1,
        TRY_CAST(replace(regexp_replace(rank2, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank2,
        TRY_CAST(replace(regexp_replace(rank3, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank3,
        TRY_CAST(replace(regexp_replace(rank4, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank4,
        TRY_CAST(replace(regexp_replace(rank5, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank5,
        TRY_CAST(replace(regexp_replace(rank6, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank6,
        TRY_CAST(replace(regexp_replace(rank7, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank7,
        TRY_CAST(replace(regexp_replace(rank8, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank8,
        TRY_CAST(replace(regexp_replace(rank9, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank9,
        TRY_CAST(replace(regexp_replace(rank10, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank10,
        TRY_CAST(replace(regexp_replace(rank11, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank11,
        TRY_CAST(replace(regexp_replace(rank12, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank12,
        TRY_CAST(replace(regexp_replace(rank13, '[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+', '', 'g'), ',', '.') AS DECIMAL(10, 4)) AS rank13,
        load_date, file_mtime, source_file, line_no
    FROM staged
)
SELECT nomer, full_name, code_applicant, city, specialization, program, priority, score_without_vi, all_vi_passed, rank1, rank2, rank3, rank4, rank5, rank6, rank7, rank8, rank9, rank10, rank11, rank12, rank13
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY nomer ORDER BY load_date, file_mtime, source_file, line_no) AS k
    FROM typed
    WHERE nomer IS NOT NULL
)
WHERE k = 1
"""


# Reference SQL (DuckDB dialect, bak_applications registered as a view) stating
# what ods_bak_applications returns; the tests compare the Spark job with it.
ODS_APPLICATIONS_SQL = """
WITH staged AS (
    SELECT * EXCLUDE (k) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY load_date, file_mtime, source_file, line_no) AS k
        FROM bak_applications
        WHERE id IS NOT NULL
    )
    WHERE k = 1
), ids AS (
    SELECT *,
           regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS s,
           regexp_replace(substring(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), 4), '^0+([0-9])', '\\1') AS digits,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS BIGINT) AS numeric_id
    FROM staged
), typed AS (
    SELECT
        CASE WHEN s IS NULL OR s IN ('', 'nan', 'None') THEN NULL
             WHEN starts_with(s, '00-') AND regexp_full_match(substring(s, 4), '[0-9]+')
                 THEN '00-' || CASE WHEN length(digits) < 9 THEN lpad(digits, 9, '0') ELSE digits END
             WHEN starts_with(s, '00-') THEN s
             WHEN regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND numeric_id IS NOT NULL
                 THEN '00-' || printf('%09d', numeric_id)
             ELSE s
        END AS app_id,
        CASE WHEN regexp_replace(full_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(full_name, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS full_name,
        CASE WHEN regexp_replace(code_applicant, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(code_applicant, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS code_applicant,
        CASE WHEN regexp_replace(city, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(city, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 100) END AS city,
        CASE WHEN regexp_replace(specialization, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(specialization, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS specialization,
        CASE WHEN regexp_replace(program, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(program, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS program,
        CASE WHEN TRY_CAST(regexp_replace(priority, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10)) = floor(TRY_CAST(regexp_replace(priority, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) THEN TRY_CAST(TRY_CAST(regexp_replace(priority, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10)) AS INTEGER) END AS priority,
        CASE WHEN regexp_replace(reg_number, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN substring(regexp_replace(regexp_replace(reg_number, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g'), 1, 50) END AS reg_number,
        CASE WHEN regexp_replace(uniq_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(uniq_code, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS uniq_code,
        CASE WHEN regexp_replace(sspvo_status, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') <> '' THEN regexp_replace(regexp_replace(sspvo_status, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), '[\\x{FFFD}\\p{Co}]', '', 'g') END AS sspvo_status,
        load_date, file_mtime, source_file, line_no
    FROM ids
)
SELECT app_id, full_name, code_applicant, city, specialization, program, priority, reg_number, uniq_code, sspvo_status
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY app_id ORDER BY load_date, file_mtime, source_file, line_no) AS k
    FROM typed
    WHERE app_id IS NOT NULL
)
WHERE k = 1
"""


# Reference SQL (DuckDB dialect, bak_applications registered as a view) stating
# what normalize_application_ids returns.
APPLICATION_ID_FORMS_SQL = """
WITH raw AS (
    SELECT id AS raw_id, CAST(count(*) AS BIGINT) AS rows FROM bak_applications GROUP BY id
), ids AS (
    SELECT *,
           regexp_replace(raw_id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS s,
           regexp_replace(substring(regexp_replace(raw_id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g'), 4), '^0+([0-9])', '\\1') AS digits,
           TRY_CAST(trunc(TRY_CAST(regexp_replace(raw_id, '^[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+|[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]+$', '', 'g') AS DECIMAL(38, 10))) AS BIGINT) AS numeric_id
    FROM raw
)
SELECT raw_id,
       CASE WHEN s IS NULL OR s IN ('', 'nan', 'None') THEN NULL
            WHEN starts_with(s, '00-') AND regexp_full_match(substring(s, 4), '[0-9]+')
                THEN '00-' || CASE WHEN length(digits) < 9 THEN lpad(digits, 9, '0') ELSE digits END
            WHEN starts_with(s, '00-') THEN s
            WHEN regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND numeric_id IS NOT NULL
                THEN '00-' || printf('%09d', numeric_id)
            ELSE s
       END AS app_id,
       rows
FROM ids
"""
