"""Values beyond the sizes that parsers and libraries handle by default. All input is made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from campusledger.functions import names, values
from campusledger.operators.fuzzy import similarity
from campusledger.plans import master, report
from campusledger.streaming import folder as folder_stream
from campusledger.streaming import receipts


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "v string").select(column(F.col("v"))).first()[0]


def test_long_names_differing_by_a_letter_are_similar(spark):
    name = "programme of applied data analysis " * 7
    row = spark.createDataFrame([(name, name[:-2] + "x ")], "a string, b string").select(similarity("a", "b")).first()
    assert row[0] > 0.99


def test_numbers_of_any_length(spark):
    assert one(spark, "12345678901234567890123", names.normalize_application_id) == "00-12345678901234567890123"
    assert one(spark, "00123.0", names.normalize_application_id) == "00-000000123"
    assert one(spark, "2.00000000001", values.whole_int) is None
    assert one(spark, "2.000", values.whole_int) == 2
    for text, expected in {"0.99999999999": 0, "-,99999999999": 0, "-12,7": -12, "1 200": 1200, "1e2": 100, "x": None}.items():
        assert one(spark, text, values.truncated_int) == expected


def test_translation_is_cut_to_the_end(spark):
    assert one(spark, "Право / Law\nand more", names.normalize_program_name) == "Право"


def test_many_small_receipt_files_are_one_batch(spark, small_dir, tmp_path):
    landed = spark.read.parquet(f"{small_dir}/mag_payments.parquet")
    landed.repartition(6).write.parquet(str(tmp_path / "landing"))
    out = [str(tmp_path / name) for name in ("table", "rejects", "progress")]
    receipts.start_receipt_upserts(receipts.landing_stream(spark, str(tmp_path / "landing")), *out).awaitTermination()
    assert [p.name for p in (tmp_path / "table").glob("batch=*")] == ["batch=0"]
    ids = master.type_payments(landed).where("payment_id is not null").select("payment_id")
    assert receipts.current_receipts(spark, out[0]).count() == ids.distinct().count()


def test_many_small_listing_files_are_one_batch(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/drop_files.parquet").repartition(6).write.parquet(str(tmp_path / "listing"))
    out = [str(tmp_path / name) for name in ("cells", "errors", "progress")]
    folder_stream.start_folder_ingest(folder_stream.listing_stream(spark, str(tmp_path / "listing")), *out).awaitTermination()
    batches = [p for p in (tmp_path / "cells").glob("batch=*") if spark.read.parquet(str(p)).count()]
    assert [p.name for p in batches] == ["batch=0"]


def test_report_rows_with_equal_numbers_keep_their_values(spark):
    tree = report.classify_template(
        spark.createDataFrame([("1", "ИТОГО"), ("2", "Очное обучение"), ("3", "Направление подготовки Право"), ("4", "Б"), ("4", "А")], "row_num string, name string")
    )
    metrics = ", ".join(f"{m} bigint" for m in report.METRICS)
    leaves = spark.createDataFrame([("а", *[1] * len(report.METRICS), 5), ("б", *[2] * len(report.METRICS), 6)], f"match_key string, {metrics}, criterion int")
    previous = spark.createDataFrame([], "name string, signed_prev bigint")
    rows = report.assemble(tree, leaves, previous).orderBy("row_no").collect()
    assert [(r.name, r.signed) for r in rows] == [
        ("ИТОГО", 3), ("Очное обучение", 3), ("Направление подготовки Право", 3), ("А", 1), ("Б", 2)
    ]
