"""Exact decimal arithmetic for amounts, shares and discounted line amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import LINE_AMOUNT, MONEY, MONEY_SUM


def share_percent(part: Column, total: Column) -> Column:
    """``round(part / total, 4) * 100`` rounded half away from zero, as ``decimal(18,2)``.

    ``part`` must stay ``decimal(18,2)``: dividing by a ``decimal(28,2)`` total then keeps 20
    decimal places, so the 4-place rounding sees the exact quotient.  Wider operands would round
    the quotient before the 4-place rounding and can move results such as 0.1234495.
    """
    ratio = part.cast(MONEY) / total.cast(MONEY_SUM)
    return (F.round(ratio, 4) * F.lit(100)).cast(MONEY)


def discount_factor(discount_pct: Column) -> Column:
    """``1 - discount_pct / 100`` exactly, as ``decimal(7,4)``."""
    return ((F.lit(100) - discount_pct) / F.lit(100)).cast("decimal(7,4)")


def line_amount(price: Column, qty: Column, discount_pct: Column) -> Column:
    """``price * qty * (1 - discount_pct / 100)``, exact, not rounded; NULL when a factor is NULL.

    price (18,2) x qty (9,2) is exact at 4 places and the factor at 4 more, so the product is exact
    at 8 places and fits ``decimal(38,8)``.
    """
    return (price * qty * discount_factor(discount_pct)).cast(LINE_AMOUNT)


def gross_amount(price: Column, qty: Column) -> Column:
    """``price * qty`` as ``decimal(38,4)``."""
    return (price * qty).cast("decimal(38,4)")


def money_sum(col: Column) -> Column:
    """Sum of money, NULLs ignored, NULL when no value, as ``decimal(28,2)``."""
    return F.sum(col).cast(MONEY_SUM)


def difference(a: Column, b: Column, dtype=MONEY_SUM) -> Column:
    """``a - b`` in the given decimal type; NULL when either side is NULL."""
    return (a - b).cast(dtype)


def floor_of(reference_salary: Column, divisor: int = 5) -> Column:
    """Indexation floor: the reference salary divided by ``divisor``, rounded half up to cents."""
    return F.round(reference_salary / F.lit(divisor), 2).cast(MONEY)
