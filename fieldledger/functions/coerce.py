"""Reading numbers and dates typed into forms.

A typed number is its leading numeric prefix after white space (sign,
digits, fraction, exponent); anything without one counts as 0, the way the
sale form reads its fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.text import trim_ws

NUMERIC_PREFIX = r"^[ \t\n\r\x0b\x0c]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"


def numeric_prefix(s: Column) -> Column:
    """The prefix as an exact decimal, 0 when there is none, null above 22 digits."""
    raw = F.regexp_extract(F.coalesce(s, F.lit("")), NUMERIC_PREFIX, 1)
    return F.when(raw == "", F.lit(0).cast("DECIMAL(38,16)")).otherwise(raw.try_cast("DECIMAL(38,16)"))


def typed_money(s: Column) -> Column:
    """A typed amount rounded to cents; null if a stored amount can't hold it."""
    return F.round(numeric_prefix(s), 2).try_cast("DECIMAL(14,2)")


def typed_int(s: Column) -> Column:
    """A typed count: the integer part of its numeric prefix; null from ten billion on."""
    n = numeric_prefix(s)
    return F.when(F.abs(n) < F.lit(10 ** 10), n.cast("BIGINT"))


def typed_percent(s: Column) -> Column:
    """A typed percentage to six decimals; null if it has more than three digits before them."""
    return F.round(numeric_prefix(s), 6).try_cast("DECIMAL(9,6)")


def typed_date(s: Column) -> Column:
    """A strictly valid yyyy-MM-dd date, else null."""
    t = trim_ws(s)
    valid = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(valid, F.try_to_date(t, "yyyy-MM-dd"))


def blank_default(s: Column, default, zero_is_blank: bool = False) -> Column:
    """``default`` for null or blank text (and for "0" when ``zero_is_blank``), else the text."""
    t = trim_ws(s)
    blank = t.isNull() | (t == "")
    if zero_is_blank:
        blank = blank | (t == "0")
    return F.when(blank, F.lit(default)).otherwise(s)
