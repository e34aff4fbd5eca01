"""Column expressions shared by the operators."""

from lotledger.functions.timekeys import (
    epoch_micros,
    epoch_seconds,
    epoch_to_time,
    minute_key,
    seconds_between,
)
from lotledger.functions.money import pct, side_of, to_micro_units

__all__ = [
    "epoch_micros",
    "epoch_seconds",
    "epoch_to_time",
    "minute_key",
    "seconds_between",
    "pct",
    "side_of",
    "to_micro_units",
]
