"""Every warehouse job over the odd tables (NULLs, repeated rows and keys).

Each job must run over the whole tables and return one row per its documented key.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from campusledger.functions import numeric_code
from campusledger.plans import audits, bachelor, master


def test_fetch_stages_first_row_per_key(spark, odd_dir):
    from campusledger.plans import fetch
    from campusledger.sources.landing import read_table

    files = read_table(spark, odd_dir, "drop_files")
    staged = fetch.fetch(files, "mag", newest_only=True)
    for table, df in staged.items():
        landing = read_table(spark, odd_dir, table)
        assert set(df.columns) == set(landing.columns)
    keys = {"mag_payments": ["payment_id"], "mag_plan": ["program_name"], "mag_schedules": ["schedule_code"]}
    for table, key in keys.items():
        df = staged[table]
        stats = df.agg(F.count("*").alias("n"), F.count_distinct(F.struct(*key)).alias("k")).first()
        assert stats.n == stats.k
        assert df.where(F.col(key[0]).isNull()).count() == 0
    summary = fetch.fetch_bak_stg(spark, odd_dir).collect()
    assert all(r.rows_staged <= r.rows_read for r in summary)


@pytest.mark.parametrize("columns", [20, 3])
def test_enriched_students_pivot_matches_python(spark, odd_dir, monkeypatch, columns):
    monkeypatch.setattr(bachelor, "MAX_PRIORITIES", columns)

    star = bachelor.BachelorStar(spark, odd_dir)
    got = star.mart_enriched_students()
    assert len(got.columns) == 18 + 5 * columns + 1
    choices = defaultdict(lambda: defaultdict(list))  # per unique code and priority
    codes = {r.applicant_id: r.code for r in star.applicants.select("applicant_id", numeric_code("uniq_code").alias("code")).collect()}
    programs = {r.program_id: r.program for r in star.programs.collect()}
    for r in star.fact_applications().where("is_current and priority is not null").collect():
        if codes[r.applicant_id] is not None:
            choices[codes[r.applicant_id]][r.priority].append(programs[r.program_id])
    rows = got.withColumn("code", numeric_code("uniq_code")).collect()
    assert any(r.further_choices for r in rows) == (columns == 3)
    for r in rows:
        mine = {p: max(names) for p, names in choices[r.code].items()} if r.code is not None else {}
        assert [r[f"prog_p{p}"] for p in range(1, columns + 1)] == [mine.get(p) for p in range(1, columns + 1)]
        assert [(c.prio, c.prog) for c in r.further_choices] == sorted((p, name) for p, name in mine.items() if p > columns)
    cons = star.fact_contracts().where("is_current")
    apps = star.fact_applications().where("is_current")
    # every current contract appears once per matching current application (at least once)
    key = ["applicant_id", "program_id", "priority"]
    per_contract = cons.join(apps.select(*key), key, "left").groupBy("dogovor").count()
    expected = {r.dogovor: r["count"] for r in per_contract.collect()}
    counted = {r.dogovor: r["count"] for r in got.groupBy("dogovor").count().collect()}
    assert counted == expected
