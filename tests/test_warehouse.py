"""Whole runs: layers built from stored layers hold what the jobs give over the staged rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from campusledger.plans import fetch, master, report, warehouse
from campusledger.sources.landing import MASTER_TABLES, StoredTables, read_table
from campusledger.sources.store import TableStore


@pytest.fixture(scope="module")
def staged_dir(spark, odd_dir, tmp_path_factory):
    """The master exports staged as landing tables of their own, for the jobs to run on without a store."""
    folder = str(tmp_path_factory.mktemp("staged"))
    files = read_table(spark, odd_dir, "export_files")
    tables = fetch.fetch(files, "mag", newest_only=True, load_date=report.REPORT_DATE)
    for name in ("report_template", "report_history"):
        tables[name] = read_table(spark, odd_dir, name)
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_layers_equal_jobs_over_staged_rows(spark, odd_dir, staged_dir, tmp_path, monkeypatch):
    files, out = read_table(spark, odd_dir, "export_files"), str(tmp_path / "mag")
    run = lambda **options: warehouse.run_layers(spark, "mag", files, odd_dir, out, landing=False, load_date=report.REPORT_DATE, **options)
    first = run(layers=("stg", "ods", "dds"))
    assert [r.layer for r in first] == ["stg", "ods", "dds"] and all(r.seconds > 0 for r in first)
    store = TableStore(spark, out)
    assert all(store.read(w.table).count() == w.rows for r in first for w in r.writes)

    jobs = {"fact_mag_contracts": master.fact_contracts, "fact_mag_payments": master.fact_payments, "dim_mag_programs": master.dim_programs}
    for table, job in jobs.items():
        expected, got = job(spark, staged_dir), store.read(table)
        assert expected.count() > 0 and set(map(tuple, got.select(*expected.columns).collect())) == set(map(tuple, expected.collect()))

    with monkeypatch.context() as patch:  # a run that dies in its last layer leaves the others, and can go on there
        patch.setitem(warehouse.MASTER_LAYERS["mart"], "mart_mag_daily_report", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(layers=("mart",))
    assert "mart_mag_contracts" not in TableStore(spark, out)
    (marts,) = run(layers=("mart",))
    store = TableStore(spark, out)
    for table, job in {"mart_mag_payments": master.mart_payments, "mart_mag_daily_report": report.daily_report}.items():
        expected = sorted(map(tuple, job(spark, staged_dir).collect()), key=str)
        assert expected and sorted(map(tuple, store.read(table).collect()), key=str) == expected

    stored = StoredTables(odd_dir, store, frozenset({"fact_mag_contracts", "dim_mag_applicants", "dim_mag_programs"}), landing=False)
    files_read = master.mart_contracts(spark, stored)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(is_current" in files_read or "is_current" in files_read.split("PartitionFilters: ")[1]


def test_rows_are_typed_once_for_all_layers(spark, small_dir, tmp_path, monkeypatch):
    files, calls = read_table(spark, small_dir, "drop_files"), Counter()
    with monkeypatch.context() as patch:
        for name in ("type_contracts", "type_schedules", "type_payments"):
            patch.setattr(master, name, lambda rows, name=name, typing=getattr(master, name): calls.update([name]) or typing(rows))
        warehouse.run_layers(spark, "mag", files, small_dir, str(tmp_path), layers=("stg", "ods", "dds"))
    assert calls == {"type_contracts": 1, "type_schedules": 1, "type_payments": 1}
    store = TableStore(spark, str(tmp_path))
    staged = StoredTables(small_dir, store, frozenset(MASTER_TABLES))
    for table, job in {"fact_mag_contracts": master.fact_contracts, "fact_mag_schedules": master.fact_schedules, "fact_mag_payments": master.fact_payments}.items():
        expected, got = job(spark, staged), store.read(table)
        assert expected.count() > 0 and sorted(got.select(*expected.columns).collect(), key=str) == sorted(expected.collect(), key=str)
