"""Display formats used by exports and printed documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"

# Fixed display labels of the staff roles.
ROLE_LABELS = {"admin": "Administrator", "rep": "Sales Rep", "accountant": "Accountant"}


def format_money(amount: Column, currency: str = "KES") -> Column:
    """'KES 1,234.50': currency code, grouped digits, two decimals (rounded half up first)."""
    return F.concat(F.lit(f"{currency} "), F.format_number(F.round(amount, 2), 2))


def format_date(d: Column, pattern: str = "dd MMM yyyy") -> Column:
    """'28 Apr 2026' (or another pattern); null, blank or zero dates give an em dash."""
    parsed = F.coalesce(d.cast("string").try_cast("date"), F.lit(None).cast("date"))
    return F.coalesce(F.date_format(parsed, pattern), F.lit(EM_DASH))


def role_label(role: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in ROLE_LABELS.items() for x in kv])
    return F.coalesce(mapping[role], role)


def first_word(name: Column) -> Column:
    """The first word of a name, as greetings use it."""
    return F.substring_index(F.btrim(name), " ", 1)
