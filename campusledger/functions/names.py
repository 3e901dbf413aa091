"""Identifier and programme-name normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusledger.functions.text import _col, strip

# Programme-name normalisation used to build master dimensions: a Latin
# translation suffix after a slash, then the online marks, each with the
# whitespace before it; then strip.
TRANSLATION_SUFFIX = r"(?sU)\s*/\s*[A-Za-z].*"
ONLINE_MARK_RU = r"(?iU)\s*\(онлайн\)"
ONLINE_MARK_EN = r"(?iU)\s*\(online\)"

# Spreadsheet total lines: the name starts with the word "всего" or "итого".
TOTAL_LINE = r"(?iU)^(всего|итого)\b"

# Report join key: cut from the first slash, drop everything from the first
# opening to the last closing parenthesis, drop a leading code of digits and
# dots, collapse whitespace, trim, lower-case.
MATCH_KEY_SLASH = r"(?sU)\s*/.*$"
MATCH_KEY_BRACKETS = r"(?sU)\s*\(.*\)"
MATCH_KEY_CODE = r"(?U)^[0-9.]+\s*"
MATCH_KEY_SPACES = r"(?U)\s+"

# Application id inside a master contract's application text.
APPLICATION_REF = r"(?U)Заявление\s+(\d+-\d+)"

_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def normalize_program_name(c: Column | str) -> Column:
    """Drop a Latin translation suffix and online marks; keep letter case."""
    s = F.regexp_replace(_col(c), TRANSLATION_SUFFIX, "")
    s = F.regexp_replace(s, ONLINE_MARK_RU, "")
    s = F.regexp_replace(s, ONLINE_MARK_EN, "")
    return strip(s)


def is_total_line(c: Column | str) -> Column:
    """True when the name is a spreadsheet total line; NULL names are not."""
    return F.coalesce(_col(c).rlike(TOTAL_LINE), F.lit(False))


def match_key(c: Column | str) -> Column:
    """Key used to match report template labels to plan, criteria and contracts."""
    s = F.regexp_replace(_col(c), MATCH_KEY_SLASH, "")
    s = F.regexp_replace(s, MATCH_KEY_BRACKETS, "")
    s = F.regexp_replace(s, MATCH_KEY_CODE, "")
    s = F.regexp_replace(s, MATCH_KEY_SPACES, " ")
    return F.lower(strip(s))


def normalize_application_id(c: Column | str) -> Column:
    """Collapse the id forms of bachelor applications to '00-' + 9 digits.

    '123', '123.0', '00-123' and '00-000000123' all give '00-000000123';
    longer numbers stay longer; blank, 'nan' and 'None' give NULL; other text is
    returned stripped but otherwise unchanged.
    """
    s = strip(c)
    rest = F.substring(s, 4, 1 << 20)
    digits_no_zeros = F.regexp_replace(rest, r"^0+(?=\d)", "")
    padded_digits = F.when(F.length(digits_no_zeros) < 9, F.lpad(digits_no_zeros, 9, "0")).otherwise(digits_no_zeros)
    whole = F.regexp_extract(s, r"^\+?0*([0-9]+)(\.[0-9]*)?$", 1)  # of any length
    padded_whole = F.when(F.length(whole) < 9, F.lpad(whole, 9, "0")).otherwise(whole)
    numeric = s.try_cast("decimal(38,10)").try_cast("bigint")
    return (
        F.when(s.isNull() | s.isin("", "nan", "None"), F.lit(None).cast("string"))
        .when(s.startswith("00-") & rest.rlike(r"^[0-9]+$"), F.concat(F.lit("00-"), padded_digits))
        .when(s.startswith("00-"), s)
        .when(whole != "", F.concat(F.lit("00-"), padded_whole))
        .when(s.rlike(_NUMBER) & numeric.isNotNull(), F.concat(F.lit("00-"), F.format_string("%09d", numeric)))
        .otherwise(s)
    )


def application_ref(c: Column | str) -> Column:
    """The 'digits-digits' after the word 'Заявление' (case-sensitive), else NULL."""
    return F.nullif(F.regexp_extract(_col(c), APPLICATION_REF, 1), F.lit(""))


def display_application_id(c: Column | str) -> Column:
    """Display id: '00-…' kept; all digits -> '00-' + left-padded to 9; else kept."""
    c = _col(c)
    return F.when(c.startswith("00-"), c).when(c.rlike(r"^[0-9]+$"), F.concat(F.lit("00-"), F.lpad(c, 9, "0"))).otherwise(c)


def numeric_code(c: Column | str) -> Column:
    """Text code -> rounded bigint so that '123' and '123.0' group together."""
    return F.bround(_col(c).try_cast("double")).try_cast("bigint")
