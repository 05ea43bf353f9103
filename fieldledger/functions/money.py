"""Exact money arithmetic as Column expressions.

Amounts stay decimal end to end. ``r2`` rounds to cents with halves away from
zero (Spark's decimal ``round`` is HALF_UP). Percentages are applied by
multiplying with the exact decimal 0.01 rather than dividing by 100, so no
intermediate result is widened to a floating or over-scaled type.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.sources.schemas import TOTAL



def hundredth() -> Column:
    return F.lit(Decimal("0.01"))


def zero_total() -> Column:
    return F.lit(Decimal("0.00")).cast(TOTAL)


def total(col: Column) -> Column:
    """Cast a money expression to the width used for sums and totals."""
    return col.cast(TOTAL)


def r2(col: Column) -> Column:
    """Round to cents, halves away from zero."""
    return F.round(col, 2).cast(TOTAL)


def fraction(pct: Column) -> Column:
    """5.00 (percent) as the exact factor 0.05."""
    return pct * hundredth()


def percent_of(amount: Column, pct: Column) -> Column:
    """r2(amount × pct / 100)."""
    return r2(amount * fraction(pct))


def discounted(qty_or_amount: Column, price: Column, disc_pct: Column) -> Column:
    """r2(qty × price × (1 − disc/100)); a null discount counts as none."""
    disc = F.coalesce(disc_pct, F.lit(Decimal("0.00")))
    return r2(qty_or_amount.cast("DECIMAL(20,0)") * price * (F.lit(Decimal("1")) - fraction(disc)))


def money_sum(col: Column) -> Column:
    """Sum of money that is 0, not null, over no rows."""
    return F.coalesce(F.sum(col), zero_total()).cast(TOTAL)


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """100 × n / d rounded half up to one decimal, 0 when d is 0."""
    exact = F.try_divide(numerator.cast("DECIMAL(20,0)") * F.lit(100), denominator.cast("DECIMAL(20,0)"))
    return F.coalesce(F.round(exact, 1), F.lit(Decimal("0.0"))).cast("DECIMAL(4,1)")


def payment_status(total_col: Column, paid: Column) -> Column:
    """Status after a payment: fully paid is tested first."""
    return (F.when(paid >= total_col, F.lit("paid"))
            .when(paid > 0, F.lit("partial"))
            .otherwise(F.lit("unpaid")))


def creation_status(total_col: Column, paid: Column) -> Column:
    """Status when an invoice is created: nothing paid is tested first."""
    return (F.when(paid <= 0, F.lit("unpaid"))
            .when(paid < total_col, F.lit("partial"))
            .otherwise(F.lit("paid")))


def clamp(col: Column, lo, hi) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))
