"""Exact money arithmetic on DECIMAL(10,2) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """A DECIMAL(10,2) amount as a whole number of cents."""
    return (amount * 100).cast("long")


def floor_div(x: Column, y: Column) -> Column:
    """Integer division rounding toward negative infinity, exact for 64-bit operands.

    ``x - pmod(x, y)`` is a multiple of ``y``, so the division that follows has no remainder.
    """
    return ((x - F.pmod(x, y)) / y).cast("long")


def coverage_days(amount: Column, price: Column) -> Column:
    """Days of coverage bought: ``floor(amount * 30 / price)``, computed in whole cents.

    A monthly price buys 30 days; 20.50 at 5.00 buys 123 days, 50.00 at 15.00 buys 100.
    NULL when either value is NULL or the price is zero, since a free plan has no paid end.
    """
    return F.when(price != 0, floor_div(cents(amount) * 30, cents(price)))


def coverage_end(date: Column, amount: Column, price: Column) -> Column:
    """The last covered day: the payment date plus the days of coverage bought."""
    return F.date_add(date, coverage_days(amount, price).cast("int"))
