"""Column functions that clean coded text fields.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UNKNOWN = "UNKNOWN"

# Spellings of the warning flag, compared after trimming and upper-casing.
YES_SPELLINGS = ["Y", "YES", "TRUE", "T", "1"]
NO_SPELLINGS = ["N", "NO", "FALSE", "F", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace (Spark's plain trim strips spaces only)."""
    return F.trim(_col(c).cast("string"), F.lit(UNICODE_WHITESPACE))


def _trimmed(c: Column | str, trimmed: bool) -> Column:
    return _col(c) if trimmed else trim_ws(c)


# Each cleaner takes `trimmed=True` when its input is already trimmed, so a
# staging projection can trim every value once and refer to the result;
# nested conditions then repeat only a cheap column reference.


def blank_to_null(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed text; empty becomes null, with no default."""
    return F.nullif(_trimmed(c, trimmed), F.lit(""))


def fill_unknown(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed text with case kept; null or empty becomes UNKNOWN."""
    return F.coalesce(blank_to_null(c, trimmed), F.lit(UNKNOWN))


def strip_whole_tail(c: Column) -> Column:
    """Drop the '.0' of a whole number written as a decimal ('34.0' -> '34')."""
    return F.regexp_replace(c, r"^([0-9]+)\.0$", "$1")


def code_to_text(c: Column | str, trimmed: bool = False) -> Column:
    """A numeric code as canonical text: trimmed, '.0' tail dropped, UNKNOWN when missing."""
    return F.coalesce(F.nullif(strip_whole_tail(_trimmed(c, trimmed)), F.lit("")), F.lit(UNKNOWN))


def integer_code(c: Column | str, trimmed: bool = False) -> Column:
    """Canonical integer text ('07' -> '7', '1.0' -> '1'); anything not a whole number is null.

    Leading zeros are removed as text, so arbitrarily long digit runs never overflow.
    """
    t = _trimmed(c, trimmed)
    return F.when(
        t.rlike(r"^[0-9]+(\.0)?$"),
        F.regexp_replace(t, r"^0*([0-9]+?)(\.0)?$", "$1"),
    )


def recode_keep_null(
    c: Column | str, code: str = "CHANGE CODE", replacement: str = "C", trimmed: bool = False
) -> Column:
    """Trimmed code with one literal recoded; empty becomes null; other values are kept."""
    t = _trimmed(c, trimmed)
    return F.when(t == F.lit(code), F.lit(replacement)).when(t != F.lit(""), t)


def recode_with_default(
    c: Column | str, code: str = "ENGINE SHUT DOWN", replacement: str = "ENGINE SHUTDOWN", trimmed: bool = False
) -> Column:
    """Trimmed value with one literal recoded; null or empty becomes UNKNOWN."""
    t = _trimmed(c, trimmed)
    return (
        F.when(t == F.lit(code), F.lit(replacement))
        .when(t.isNull() | (t == F.lit("")), F.lit(UNKNOWN))
        .otherwise(t)
    )


def yes_no_unknown(c: Column | str, trimmed: bool = False) -> Column:
    """Y, N or UNKNOWN from the many spellings of a yes/no flag; case and padding do not matter."""
    u = F.upper(_trimmed(c, trimmed))
    return (
        F.when(u.isin(YES_SPELLINGS), F.lit("Y"))
        .when(u.isin(NO_SPELLINGS), F.lit("N"))
        .otherwise(F.lit(UNKNOWN))
    )


def is_real_value(c: Column | str, placeholder: str = UNKNOWN) -> Column:
    """True when the value is present and is not the exact placeholder text."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(placeholder))


CLEANERS = {
    "fill_unknown": fill_unknown,
    "code_to_text": code_to_text,
    "blank_to_null": blank_to_null,
    "integer_code": integer_code,
    "recode_keep_null": recode_keep_null,
    "recode_with_default": recode_with_default,
    "yes_no_unknown": yes_no_unknown,
}


def plain_decimal(value: Column) -> Column:
    """A double as its shortest decimal text, without an exponent up to 20 digits before the point."""
    text = value.cast("string")
    decimal = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(decimal, text)).otherwise(text)
