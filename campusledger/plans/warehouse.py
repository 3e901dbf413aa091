"""Whole warehouse runs: fetch -> ODS -> DDS -> marts (-> daily report), by layer or end to end.

A run stages the export files of a folder (see :mod:`campusledger.plans.fetch`) and
builds each layer from the stored tables of the layers below. All tables of a layer
are committed to a :class:`~campusledger.sources.store.TableStore` together: a run
that fails leaves the last state of that layer as it was, and can be resumed there.
Facts are stored by current and closed versions, so marts open the current ones
only. ``<out_dir>/keys`` remembers the ids of the dimensions, so later runs into the
same folder never change one.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campusledger.operators.keys import remembered_ids
from campusledger.plans import bachelor, fetch, master, report
from campusledger.session import scratch_path
from campusledger.sources.landing import Computed, StoredTables, read_table
from campusledger.sources.store import TableStore, Written

LAYERS = ("stg", "ods", "dds", "mart")

Job = Callable[[SparkSession, StoredTables], DataFrame]

BACHELOR_ODS: dict[str, Job] = {
    "ods_bak_applications": bachelor.ods_applications,
    "ods_bak_scores": bachelor.ods_scores,
    "ods_bak_contracts": bachelor.ods_contracts,
    "ods_bak_criteria": bachelor.ods_criteria,
}

# Tables of the bachelor star schema and its marts, built from one BachelorStar per
# layer, so that the name map and the ids of the dimensions are computed once.
BACHELOR_STAR: dict[str, dict[str, Callable[[bachelor.BachelorStar], DataFrame]]] = {
    "dds": {
        "dim_bak_applicants": lambda star: star.applicants,
        "dim_bak_programs": lambda star: star.programs,
        "dim_bak_criteria": lambda star: bachelor.dim_criteria_from(star.ods, star.programs),
        "fact_bak_applications": lambda star: star.fact_applications(),
        "fact_bak_scores": lambda star: star.fact_scores(),
        "fact_bak_contracts": lambda star: star.fact_contracts(),
    },
    "mart": {
        "mart_bak_applications": lambda star: star.mart_applications(),
        "mart_bak_contracts": lambda star: star.mart_contracts(),
        "mart_bak_scores": lambda star: star.mart_scores(),
        "mart_bak_payment_summary": lambda star: star.mart_payment_summary(),
        "mart_bak_admission_stats": lambda star: star.mart_admission_stats(),
        "mart_bak_contract_history": lambda star: star.mart_contract_history(),
        "mart_bak_enriched_students": lambda star: star.mart_enriched_students(),
    },
}

MASTER_LAYERS: dict[str, dict[str, Job]] = {
    "ods": {
        "ods_mag_contracts": master.ods_contracts,
        "ods_mag_schedules": master.ods_schedules,
        "ods_mag_payments": master.ods_payments,
        "ods_mag_criteria": master.ods_criteria,
        "ods_mag_admission_plan": master.ods_plan,
    },
    "dds": {
        "dim_mag_applicants": master.dim_applicants,
        "dim_mag_programs": master.dim_programs,
        "dim_mag_criteria": master.dim_criteria,
        "dim_mag_admission_plans": master.dim_admission_plans,
        "fact_mag_contracts": master.fact_contracts,
        "fact_mag_schedules": master.fact_schedules,
        "fact_mag_payments": master.fact_payments,
    },
    "mart": {
        "mart_mag_contracts": master.mart_contracts,
        "mart_mag_payments": master.mart_payments,
        "mart_mag_admission_stats": master.mart_admission_stats,
        "mart_mag_contract_history": master.mart_contract_history,
        "mart_mag_schedule_summary": master.mart_schedule_summary,
        "mart_mag_applicant_summary": master.mart_applicant_summary,
        "mart_mag_daily_report": report.daily_report,
    },
}

# Natural key and id column of each dimension.
DIMENSION_KEYS: dict[str, tuple[tuple[str, ...], str]] = {
    "dim_bak_applicants": (("code_applicant",), "applicant_id"),
    "dim_bak_programs": (("program", "specialization", "city"), "program_id"),
    "dim_bak_criteria": (("scep",), "criteria_id"),
    "dim_mag_applicants": (("applicant_code",), "applicant_id"),
    "dim_mag_programs": (("program_name",), "program_id"),
    "dim_mag_criteria": (("program_name", "criteria_id"), "dim_criteria_id"),
    "dim_mag_admission_plans": (("program_name",), "plan_id"),
}


def keep_ids(rows: DataFrame, table: str, out_dir: str) -> DataFrame:
    """A dimension with the ids of earlier runs into ``out_dir``; other tables as they are."""
    if table not in DIMENSION_KEYS:
        return rows
    return remembered_ids(rows, os.path.join(out_dir, "keys", table), *DIMENSION_KEYS[table])


# ODS tables without the lineage of their rows.
NO_LINEAGE = ("ods_mag_criteria",)


@dataclass(frozen=True)
class LayerRun:
    """What one run wrote of a layer, and how long it took."""

    layer: str
    writes: Sequence[Written]
    seconds: float

    @property
    def rows(self) -> int:
        return sum(w.rows for w in self.writes)


def _jobs(spark: SparkSession, folder: str, layer: str, tables: StoredTables, out_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """The tables of a layer above staging, each with what computes its rows."""
    def of_job(table: str, job: Job) -> Callable[[], DataFrame]:
        options = {"with_lineage": True} if layer == "ods" and table not in NO_LINEAGE else {}
        return lambda: keep_ids(job(spark, tables, **options), table, out_dir)

    if folder == "mag" or layer == "ods":
        jobs = MASTER_LAYERS[layer] if folder == "mag" else BACHELOR_ODS
        return {table: of_job(table, job) for table, job in jobs.items()}
    star = bachelor.BachelorStar(spark, tables)
    if layer == "dds":  # ids come before any fact refers to them
        star.applicants = keep_ids(star.applicants, "dim_bak_applicants", out_dir)
        star.programs = keep_ids(star.programs, "dim_bak_programs", out_dir)
    kept = ("dim_bak_applicants", "dim_bak_programs")
    return {
        table: (lambda t=table, b=build: b(star) if t in kept else keep_ids(b(star), t, out_dir))
        for table, build in BACHELOR_STAR[layer].items()
    }


def run_layers(
    spark: SparkSession, folder: str, files: DataFrame, tables_dir: str, out_dir: str,
    layers: Sequence[str] = LAYERS, landing: bool = True, load_date: str | None = None,
) -> list[LayerRun]:
    """Build the ``layers`` of one pipeline (``bak`` or ``mag``), lowest first, from export files.

    Bachelor runs stage every file, master runs the newest of each entity. With
    ``landing`` staged rows come on top of the landing tables of ``tables_dir``;
    without, the warehouse holds this one load alone. Layers left out are read as an
    earlier run stored them. The typed rows of all loads, which master ODS tables, facts
    and the report start from, are computed once for a run.
    """
    store, visible, runs, typed = TableStore(spark, out_dir), frozenset(), [], {}
    for layer in LAYERS:
        started, before = time.monotonic(), visible
        if layer == "stg":
            staged = fetch.fetch(files, folder, newest_only=folder == "mag", load_date=load_date)
            jobs = {table: (lambda rows=rows: rows) for table, rows in staged.items()}
        else:
            if folder == "mag" and landing and not typed and layer in layers and layer != "mart":
                typed = master.typed_once(spark, StoredTables(tables_dir, store, before, landing), "contracts", "schedules", "payments")
            jobs = _jobs(spark, folder, layer, StoredTables(tables_dir, Computed(typed, store), before | typed.keys(), landing), out_dir)
        if layer in layers:
            writes = []
            for table, rows in jobs.items():
                versions = {"by": ["is_current"], "replaced": [(True,), (False,)]} if table.startswith("fact_") else {}
                writes.append(store.write(table, rows(), **versions))
            store.commit(*writes)
            runs.append(LayerRun(layer, writes, time.monotonic() - started))
        visible |= {table for table in jobs if table in store}
    return runs


def _written(spark: SparkSession, runs: Sequence[LayerRun]) -> DataFrame:
    rows = [(run.layer, w.table, w.path, w.rows) for run in runs for w in run.writes]
    return spark.createDataFrame(rows, "layer string, table_name string, path string, rows bigint")


def run_bachelor(spark: SparkSession, tables_dir: str, out_dir: str, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Bachelor warehouse: every routed export staged, then the requested layers; returns the tables written."""
    return _written(spark, run_layers(spark, "bak", read_table(spark, tables_dir, "drop_files"), tables_dir, out_dir, layers))


def run_master(spark: SparkSession, tables_dir: str, out_dir: str, layers: Sequence[str] = LAYERS) -> DataFrame:
    """Master warehouse: newest export per entity staged, then the requested layers and the daily report."""
    return _written(spark, run_layers(spark, "mag", read_table(spark, tables_dir, "drop_files"), tables_dir, out_dir, layers))


def warehouse_bak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end bachelor run into a fresh folder under the shared checkpoint folder."""
    return run_bachelor(spark, tables_dir, scratch_path(spark, "warehouse-bak"))


def warehouse_mag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end master run into a fresh folder under the shared checkpoint folder."""
    return run_master(spark, tables_dir, scratch_path(spark, "warehouse-mag"))


def warehouse_layers_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill both warehouses from the export files alone, and report rows and run time of each layer.

    The wide table of contracts with ranked choices is written but not counted.
    """
    files, rows = read_table(spark, tables_dir, "export_files"), []
    for folder in ("bak", "mag"):
        out_dir = scratch_path(spark, f"layers-{folder}")
        for run in run_layers(spark, folder, files, tables_dir, out_dir, landing=False, load_date=report.REPORT_DATE):
            counted = sum(w.rows for w in run.writes if w.table != "mart_bak_enriched_students")
            rows.append((folder, run.layer, "success", counted, run.seconds))
    return spark.createDataFrame(rows, "pipeline string, layer string, status string, rows_processed bigint, duration_sec double")
