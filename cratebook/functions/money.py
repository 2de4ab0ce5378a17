"""Arithmetic on monetary amounts that have two decimal places but are stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents as a bigint."""
    return rint(_to_column(amount) * 100).cast("bigint")


def to_decimal_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents as a decimal, for exact sums and products that could overflow a bigint."""
    return to_cents(amount).cast("decimal(20,0)")


def from_cents(amount: Column | str) -> Column:
    return _to_column(amount).cast("double") / 100


def money_sum(amount: Column | str, places: int = 2) -> Column:
    """Sum amounts with at most ``places`` decimal places, returning null if there are none.

    Doubles add integers exactly up to 2**53, so scaling to integers first makes the result
    independent of partitioning, at the speed of a plain sum and without overflow.
    """
    scale = 10**places
    return F.sum(rint(_to_column(amount) * scale)) / scale


def money_sum_or_zero(amount: Column | str, places: int = 2) -> Column:
    """Like :func:`money_sum`, but return 0 instead of null."""
    return coalesce(money_sum(amount, places), lit(0.0))


def net_amount() -> Column:
    """Return a line's discounted price (four decimal places), treating a null price or discount as 0."""
    return expr("coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0))")
