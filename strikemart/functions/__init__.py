"""Column functions: text cleaning, surrogate keys, safe dates and value rendering."""

from strikemart.functions.keys import (
    date_parts_complete,
    impossible_date,
    required_date,
    safe_date,
    surrogate_key,
)
from strikemart.functions.text import (
    UNICODE_WHITESPACE,
    UNKNOWN,
    blank_to_null,
    code_to_text,
    fill_unknown,
    integer_code,
    is_real_value,
    recode_keep_null,
    recode_with_default,
    trim_ws,
    yes_no_unknown,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "UNKNOWN",
    "blank_to_null",
    "code_to_text",
    "date_parts_complete",
    "fill_unknown",
    "impossible_date",
    "integer_code",
    "is_real_value",
    "recode_keep_null",
    "recode_with_default",
    "required_date",
    "safe_date",
    "surrogate_key",
    "trim_ws",
    "yes_no_unknown",
]
