"""Tables that change all at once: commits, parts, stopped writers, and the history of reports."""

from __future__ import annotations

from datetime import date

import pytest

from campusledger.plans import report
from campusledger.sources.landing import read_table
from campusledger.sources.store import TableStore


def rows(store, table):
    return sorted(map(tuple, store.read(table).collect()), key=str)


def test_writes_show_together_and_only_when_committed(spark, tmp_path):
    root = str(tmp_path / "store")
    store = TableStore(spark, root)
    numbers = lambda *values: spark.createDataFrame([(v, v % 2 == 0) for v in values], "n int, even boolean")
    first = store.write("numbers", numbers(1, 2, 3), by=["even"], replaced=[(True,), (False,)])
    words = store.write("words", spark.createDataFrame([("a",)], "word string"))
    assert (first.rows, words.rows) == (3, 1)
    assert "numbers" not in TableStore(spark, root)
    store.commit(first, words)
    assert rows(TableStore(spark, root), "numbers") == [(1, False), (2, True), (3, False)]

    store.write("numbers", numbers(99), by=["even"], replaced=[(False,)])  # its job died: never committed
    store.commit(store.write("numbers", numbers(4), by=["even"], replaced=[(True,)]),
                 store.write("numbers", numbers(5), by=["even"], extended=[(False,)]))
    for now in (store, TableStore(spark, root)):
        assert rows(now, "numbers") == [(1, False), (3, False), (4, True), (5, False)]
        assert rows(now, "words") == [("a",)]
    store.commit(store.write("numbers", numbers(), by=["even"], replaced=[(False,)]))
    assert rows(TableStore(spark, root), "numbers") == [(4, True)]


def test_parts_are_pruned(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    versions = spark.createDataFrame([(1, True, 0), (2, False, 1), (3, True, 1)], "id int, is_current boolean, bucket int")
    parts = [(c, b) for c in (True, False) for b in (0, 1)]
    store.commit(store.write("fact", versions, by=["is_current", "bucket"], replaced=parts))
    current = store.read("fact").where("is_current")
    assert sorted(r.id for r in current.collect()) == [1, 3]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # or the plan shows the first filters only
    plan = current.select("id")._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "is_current" in filters and "bucket" in filters and "run" in filters


def test_a_rerun_of_a_report_replaces_its_day_only(spark, odd_dir, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    history = read_table(spark, odd_dir, "report_history")
    report.start_history(store, history)
    before = {tuple(r) for r in history.select(*report.HISTORY_COLUMNS).collect()}
    assert set(rows(store, "report_history")) == before

    day = "2025-08-13"
    made = spark.createDataFrame([(1, "ИТОГО", 12), (2, "Право", 7)], "row_no int, name string, signed bigint")
    others = {r for r in before if r[0] != date(2025, 8, 13)}
    written = {(date(2025, 8, 13), "1", "ИТОГО", "12"), (date(2025, 8, 13), "2", "Право", "7")}
    with monkeypatch.context() as patch:
        def stop(*writes):
            raise KeyboardInterrupt
        patch.setattr(store, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            report.write_report(store, made, day)
    assert set(rows(TableStore(spark, str(tmp_path)), "report_history")) == before
    for _ in range(2):
        report.write_report(store, made, day)
        assert set(rows(store, "report_history")) == others | written
    assert len(rows(store, "daily_reports")) == 2
