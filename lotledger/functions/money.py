"""Side, percentage and rounding expressions for ledger amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the two ledger sides.
SELL = "sell"
BUY = "buy"


def side_of(amount: Column) -> Column:
    """'sell' for a negative amount, 'buy' otherwise (zero is a buy); null stays null."""
    return F.when(amount < 0, F.lit(SELL)).when(amount >= 0, F.lit(BUY))


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the divisor is zero."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def to_micro_units(value: Column) -> Column:
    """A double rounded to 6 decimals, the grain at which money values compare equal."""
    return F.round(value, 6)
