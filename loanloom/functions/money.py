"""Monetary arithmetic. Sums remain exact decimals; only means and ratios use doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(15, 2)
RATE = DecimalType(5, 4)
TOTAL = DecimalType(25, 2)


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `TOTAL`."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce_to_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def outstanding_principal_fraction(
    monthly_rate: Column, term: Column, payments_made: Column
) -> Column:
    """Return the fraction of an annuity loan's principal outstanding after `payments_made`."""
    growth = 1 + monthly_rate
    return (F.pow(growth, term) - F.pow(growth, payments_made)) / (
        F.pow(growth, term) - 1
    )
