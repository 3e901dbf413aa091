"""Column cleansing expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from campusledger import functions as CF


def _eval(spark, expr_fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", expr_fn("v").alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_whole_int(spark):
    assert _eval(spark, CF.whole_int, ["2", " 2.0 ", "2.5", "1 200", "abc", None, ""]) == [2, 2, None, None, None, None, None]


def test_truncated_int(spark):
    assert _eval(spark, CF.truncated_int, ["1 200", "-12,7", "x", None]) == [1200, -12, None, None]


def test_locale_decimal_unicode_spaces(spark):
    out = _eval(spark, lambda c: CF.locale_decimal(c, 14, 2, True), ["24 500,55", "1 000,5", "-", "1,234.5", None])
    assert out == [Decimal("24500.55"), Decimal("1000.50"), None, None, None]


def test_locale_decimal_master_keeps_nbsp_unparsable(spark):
    out = _eval(spark, lambda c: CF.locale_decimal(c, 18, 4, False), ["24 500,55", "1 000"])
    assert out == [Decimal("24500.5500"), None]


def test_booleans(spark):
    assert _eval(spark, CF.bachelor_boolean, ["Да", " нет ", "1", "true", None]) == [True, False, True, None, None]
    assert _eval(spark, CF.master_boolean, ["TRUE", "no", "0", "maybe"]) == [True, False, False, None]


def test_dayfirst_date(spark):
    out = _eval(spark, CF.dayfirst_date, ["10.07.2025 10:00:00", "1.2.2025", "31.02.2025", "2025-07-10", None])
    assert out == [dt.date(2025, 7, 10), dt.date(2025, 2, 1), None, None, None]


def test_free_form_date(spark):
    out = _eval(spark, CF.free_form_date, ["2025-07-10", "07.10.2025", "25.07.2025", "junk"])
    assert out == [dt.date(2025, 7, 10), dt.date(2025, 7, 10), dt.date(2025, 7, 25), None]


def test_normalize_application_id(spark):
    raw = ["123", "123.0", "00-123", "00-000000123", " 1234567890 ", "nan", "None", "", "abc", None]
    assert _eval(spark, CF.normalize_application_id, raw) == [
        "00-000000123", "00-000000123", "00-000000123", "00-000000123", "00-1234567890",
        None, None, None, "abc", None,
    ]


def test_program_names(spark):
    raw = ["Финансы / Finance", "Право (онлайн)", "Data (Online)", "  Экономика  "]
    assert _eval(spark, CF.normalize_program_name, raw) == ["Финансы", "Право", "Data", "Экономика"]
    assert _eval(spark, CF.is_total_line, ["Итого по факультету", "всего", "Всеобщая история", None]) == [True, True, False, False]


def test_match_key(spark):
    raw = ["38.04.01 Финансы и кредит / Finance", "Право (онлайн)", "  Data   Science  "]
    assert _eval(spark, CF.match_key, raw) == ["финансы и кредит", "право", "data science"]


def test_text_rules(spark):
    assert _eval(spark, CF.sentinel_text, ["", "None", "  x ", "   "]) == [None, None, "x", ""]
    assert _eval(spark, CF.strip, ["  a  ", None]) == ["a", None]


def test_imputed_day_is_stable(spark):
    first = _eval(spark, lambda c: CF.imputed_day(c, "2025-06-20", 60), ["K-1", "K-2", "K-1"])
    assert first[0] == first[2]
    assert all(dt.date(2025, 6, 20) <= d < dt.date(2025, 8, 19) for d in first)


def test_strip_removes_every_unicode_space(spark):
    chars = [chr(n) for n in range(1, 0x10000) if not 0xD800 <= n < 0xE000]
    texts = [*(f"{c}{c}a{c}b{c}" for c in chars), "   \t", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", CF.strip("t").alias("stripped")).collect()
    assert [r.t for r in rows if r.stripped != r.t.strip()] == []
