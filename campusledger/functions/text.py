"""Text cleansing expressions.

All functions take and return ``Column`` objects and compile to JVM string
functions, so they stay inside whole-stage code generation. NULL in gives NULL
out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip() sees it: the Unicode White_Space
# property plus the four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1C}-\x{1F}]"
_WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_ALL_WS_PATTERN = rf"(?U){_WS}+"
# U+FFFD (replacement character) and private-use code points.
_DAMAGED_CHARS = r"[\x{FFFD}\p{Co}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (NBSP included).

    Spark's plain ``trim`` removes only U+0020, which is not enough for exports that
    carry non-breaking spaces. A pattern would be tried at every character of the
    text, so the characters are named instead.
    """
    return F.btrim(_col(c), F.lit(_WS_CHARS))


def delete_whitespace(c: Column | str, unicode: bool = True) -> Column:
    """Delete every whitespace character (Unicode) or only U+0020."""
    if unicode:
        return F.regexp_replace(_col(c), _ALL_WS_PATTERN, "")
    return F.translate(_col(c), " ", "")


def sanitized_text(c: Column | str, max_len: int | None = None) -> Column:
    """Bachelor text rule: strip; blank -> NULL; then drop U+FFFD and private-use
    characters; then cut to ``max_len`` characters.

    The damaged characters are removed after the blank test, so a cell holding a
    lone U+FFFD becomes the empty string, not NULL.
    """
    s = strip(c)
    cleaned = F.regexp_replace(s, _DAMAGED_CHARS, "")
    if max_len is not None:
        cleaned = F.substring(cleaned, 1, max_len)
    return F.when(s != "", cleaned)


def sentinel_text(c: Column | str) -> Column:
    """Master text rule: exactly '' or 'None' -> NULL, otherwise strip.

    A whitespace-only cell therefore becomes '' rather than NULL.
    """
    c = _col(c)
    return F.when(~c.isin("", "None"), strip(c))


def is_blank(c: Column | str) -> Column:
    """True when the cell is NULL or only whitespace."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")
