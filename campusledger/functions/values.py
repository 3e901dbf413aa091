"""Typed parsing of exported text: integers, decimals, booleans and dates.

Everything is ``try_cast``/``try_to_date`` based, so junk turns into NULL under
ANSI mode instead of failing the job. Numbers are parsed to decimals, never
through binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusledger.functions.text import _col, delete_whitespace, strip

# Tokens accepted as booleans, compared after strip + lower-case.
BACHELOR_TRUE = ("да", "yes", "1")
BACHELOR_FALSE = ("нет", "no", "0")
MASTER_TRUE = ("да", "true", "1", "yes")
MASTER_FALSE = ("нет", "false", "0", "no")

_WIDE_DECIMAL = "decimal(38,10)"


def whole_int(c: Column | str) -> Column:
    """Bachelor integer rule: stripped numeric text with a whole value -> int.

    '2.0' gives 2; '2.5', '1 200' and junk give NULL.
    """
    text = strip(c)
    d = text.try_cast(_WIDE_DECIMAL)
    has_fraction = text.rlike(r"\.[0-9]*[1-9][0-9]*$")  # also one that the decimal rounds away
    return F.when((d == F.floor(d)) & ~has_fraction, d.try_cast("int"))


def truncated_int(c: Column | str) -> Column:
    """Master integer rule: delete U+0020, comma -> point, parse, truncate toward zero.

    '1 200' gives 1200, '-12,7' gives -12, junk gives NULL.
    """
    cleaned = strip(F.translate(F.translate(_col(c), " ", ""), ",", "."))
    whole = F.regexp_extract(cleaned, r"^([+-]?[0-9]*)\.[0-9]+$", 1)  # cut before the decimal can round up
    is_fraction = cleaned.rlike(r"^[+-]?[0-9]*\.[0-9]+$")
    cut = F.when(~is_fraction, cleaned).when(whole.isin("", "+", "-"), "0").otherwise(whole)
    return cut.try_cast(_WIDE_DECIMAL).try_cast("int")


def locale_decimal(c: Column | str, precision: int, scale: int, unicode_spaces: bool) -> Column:
    """Decimal with space thousand groups and a decimal comma.

    ``unicode_spaces`` selects which spaces are deleted: every Unicode whitespace
    character (bachelor exports) or U+0020 only (master exports, where an NBSP
    group leaves the value unparsable). '-' and '1,234.5' give NULL.
    """
    c = _col(c)
    if unicode_spaces:
        cleaned = delete_whitespace(c, unicode=True)
    else:
        cleaned = strip(delete_whitespace(c, unicode=False))
    return F.translate(cleaned, ",", ".").try_cast(f"decimal({precision},{scale})")


def token_boolean(c: Column | str, true_tokens, false_tokens) -> Column:
    """Map lower-cased, stripped tokens to true/false; anything else is NULL."""
    v = F.lower(strip(c))
    return F.when(v.isin(*true_tokens), F.lit(True)).when(v.isin(*false_tokens), F.lit(False))


def bachelor_boolean(c: Column | str) -> Column:
    return token_boolean(c, BACHELOR_TRUE, BACHELOR_FALSE)


def master_boolean(c: Column | str) -> Column:
    return token_boolean(c, MASTER_TRUE, MASTER_FALSE)


def dayfirst_date(c: Column | str) -> Column:
    """'d.m.yyyy' optionally followed by ' H:M:S', as a valid day-first date.

    ISO dates, impossible dates ('31.02.2025') and times without seconds give NULL.
    """
    s = strip(c)
    # each text is parsed once, as failed parses are slow
    return F.when(s.contains(":"), F.try_to_date(s, "d.M.yyyy H:m:s")).otherwise(F.try_to_date(s, "d.M.yyyy"))


def free_form_date(c: Column | str) -> Column:
    """Lenient date reading used for bachelor contract dates.

    ISO 'yyyy-mm-dd' is read as such. Dotted 'a.b.yyyy' (optionally followed by
    a time) is read month-first when that is a valid date, otherwise
    day-first. Anything else gives NULL.
    """
    s = strip(c)
    iso = F.try_to_date(F.regexp_extract(s, r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$", 1), "yyyy-M-d")
    dotted = r"^(\d{1,2})\.(\d{1,2})\.(\d{4})(?:\s+\d{1,2}:\d{1,2}(?::\d{1,2})?)?$"
    a = F.regexp_extract(s, dotted, 1)
    b = F.regexp_extract(s, dotted, 2)
    y = F.regexp_extract(s, dotted, 3)
    month_first = F.try_to_date(F.concat_ws("-", y, a, b), "yyyy-M-d")
    day_first = F.try_to_date(F.concat_ws("-", y, b, a), "yyyy-M-d")
    return F.coalesce(iso, month_first, day_first)


def imputed_day(key: Column | str, start: str, days: int) -> Column:
    """A stable pseudo-random day in ``[start, start + days)`` derived from a key.

    Uses the first 8 hex digits of md5(key) modulo ``days``, so the same key
    always gets the same day on every run.
    """
    h = F.conv(F.substring(F.md5(_col(key)), 1, 8), 16, 10).cast("bigint")
    return F.date_add(F.lit(start).cast("date"), (h % days).cast("int"))
