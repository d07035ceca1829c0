"""Money expressions: exact decimal line amounts and dashboard number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import AMOUNT_TYPE, PRICE_TYPE


def price_at_4_decimals(price: Column) -> Column:
    """The stored 32-bit price counted at 4 decimals (a stored 2.675 counts as 2.6750); NULL if out of range."""
    return price.try_cast(PRICE_TYPE)


def unrounded_amount(quantity: Column, price: Column) -> Column:
    """Quantity times the 4-decimal price, exact, without rounding to cents."""
    return quantity.cast("decimal(10,0)") * price_at_4_decimals(price)


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times price rounded half away from zero to cents; NULL if either is NULL.

    An amount too large for its column is NULL too, so one dirty price never fails a job.

    Decimal arithmetic keeps 1 x 2.675 at 2.68 and 80995 x 2.08 at 168469.60, which
    32-bit float arithmetic would get wrong, and makes sums exact in any order.
    """
    return F.round(unrounded_amount(quantity, price), 2).try_cast(AMOUNT_TYPE)


def as_double(total: Column) -> Column:
    """Cast an exact decimal total to double as the last step of an aggregate."""
    return total.cast("double")


def format_count(value: Column) -> Column:
    """A whole number with thousands commas, such as 1,234,567 or -1,234."""
    return F.format_number(value.cast("long"), 0)


def format_euro(value: Column) -> Column:
    """A euro-labelled amount with commas and two decimals (half to even), e.g. €1,234.50."""
    return F.concat(F.lit("€"), F.format_number(value.cast("double"), 2))
