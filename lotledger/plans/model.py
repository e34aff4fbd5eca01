"""The chain from raw ledger rows to the cost report, shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Callable

from pyspark.sql import DataFrame

from lotledger.operators import fifo, ledger, pricing, valuation
from lotledger.session import checkpoint_root


@dataclass
class LedgerModel:
    """Lazily built stages of one ledger: usable rows, settled legs, transactions, allocations.

    Each stage is a DataFrame plan; nothing runs until a result is written or
    collected. ``blocks`` sets the number of range blocks of ordered scans
    (default: the shuffle partition count). ``strategy`` is the lot-matching
    method: a function (transactions, blocks) -> allocation rows with the
    columns of ``fifo.allocations_detail``; first in, first out by default.
    """

    raw: DataFrame
    blocks: int | None = None
    strategy: Callable[[DataFrame, int | None], DataFrame] = fifo.allocations_detail

    @cached_property
    def usable(self) -> DataFrame:
        return ledger.usable_ledger(self.raw)

    @cached_property
    def settled(self) -> DataFrame:
        return ledger.settled_legs(self.raw)

    @cached_property
    def transactions(self) -> DataFrame:
        return ledger.transactions_from_counts(ledger.single_legs(self.raw))

    @cached_property
    def saved_transactions(self) -> DataFrame:
        """Transactions saved once (reliable checkpoint) for the steps that read them several times."""
        checkpoint_root(self.raw.sparkSession)
        return self.transactions.checkpoint(eager=True)

    @cached_property
    def allocations_detail(self) -> DataFrame:
        checkpoint_root(self.raw.sparkSession)
        return self.strategy(self.saved_transactions, self.blocks).checkpoint(eager=True)

    @cached_property
    def allocations(self) -> DataFrame:
        return self.allocations_detail.select(*fifo.ALLOCATION_COLUMNS)

    @cached_property
    def inventory(self) -> DataFrame:
        return fifo.inventory(self.saved_transactions, self.allocations)

    @cached_property
    def requests(self) -> DataFrame:
        return pricing.price_requests(self.usable)

    def report_detail(self, price_table: DataFrame) -> DataFrame:
        prices = pricing.distinct_prices(price_table)
        return valuation.report_detail(self.saved_transactions, self.allocations_detail, prices)

    def priced_transactions(self, price_table: DataFrame) -> DataFrame:
        return valuation.priced_transactions(self.saved_transactions, pricing.distinct_prices(price_table))
