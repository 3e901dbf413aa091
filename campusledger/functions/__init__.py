"""Column-level cleansing expressions (JVM-side, codegen friendly)."""

from campusledger.functions.names import (
    application_ref,
    display_application_id,
    is_total_line,
    match_key,
    normalize_application_id,
    normalize_program_name,
    numeric_code,
)
from campusledger.functions.text import delete_whitespace, is_blank, sanitized_text, sentinel_text, strip
from campusledger.functions.values import (
    bachelor_boolean,
    dayfirst_date,
    free_form_date,
    imputed_day,
    locale_decimal,
    master_boolean,
    truncated_int,
    whole_int,
)

__all__ = [
    "application_ref",
    "bachelor_boolean",
    "dayfirst_date",
    "delete_whitespace",
    "display_application_id",
    "free_form_date",
    "imputed_day",
    "is_blank",
    "is_total_line",
    "locale_decimal",
    "master_boolean",
    "match_key",
    "normalize_application_id",
    "normalize_program_name",
    "numeric_code",
    "sanitized_text",
    "sentinel_text",
    "strip",
    "truncated_int",
    "whole_int",
]
