"""End-to-end jobs that write their results and audit what they wrote.

Each job takes DataFrames and an output folder, writes every result table
there, reads the saved rows back for the next step (so no plan is computed
twice and lineage stays short), and returns the saved rows of its main table.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import fifo, gains, ledger, pricing, staking, valuation
from lotledger.sources import sinks, tables, ticks_json


class AuditFailure(RuntimeError):
    """A written result broke an invariant of lot matching."""


def _path(out: str, name: str) -> str:
    return os.path.join(out, name)


def ingest_ledger(raw: DataFrame, out: str) -> DataFrame:
    """Typed ledger table: distinct usable rows with their side; rejects and multi-leg refids aside.

    The three tables are written as concurrent jobs.
    """
    _, _, typed = in_parallel(
        lambda: sinks.write_table(ledger.ledger_rejects(raw), _path(out, "ledger_rejects")),
        lambda: sinks.write_table(ledger.multi_leg_refids(ledger.settled_legs(raw)), _path(out, "multi_leg_refids")),
        lambda: sinks.write_table(ledger.usable_ledger(raw), _path(out, "ledger")),
    )
    return typed


def ingest_tick_payloads(payloads: DataFrame, out: str) -> DataFrame:
    """Tick table decoded from stored responses; failed responses go to a rejects table."""
    sinks.write_table(ticks_json.payload_rejects(payloads), _path(out, "tick_rejects"))
    return sinks.write_table(ticks_json.decode_ticks(payloads), _path(out, "ticks"))


def in_parallel(*steps):
    """Run independent steps (each one or more Spark jobs) as concurrent jobs; return their results.

    Spark schedules jobs submitted from several threads side by side, so small
    independent writes share the cluster instead of queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def audit_report(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lot-usage and lot-timing violations found in a written cost report."""
    lots = report.select("account_id", "refid", "amount_buy").distinct()
    alloc = report.where(F.col("refid_foundings").isNotNull()).select(
        "account_id", "refid", "refid_foundings", "quantity"
    )
    return fifo.audit_lot_usage(lots, alloc), fifo.audit_lot_timing(report)


def _fail_on_violations(report: DataFrame) -> None:
    usage, timing = audit_report(report)
    bad_usage, bad_timing = in_parallel(lambda: usage.limit(1).count(), lambda: timing.limit(1).count())
    if bad_usage or bad_timing:
        raise AuditFailure(f"lot audit failed: overdrawn lots={bool(bad_usage)}, lots not before sale={bool(bad_timing)}")


def tax_report(
    raw: DataFrame,
    price_table: DataFrame,
    out: str,
    blocks: int | None = None,
    strategy=fifo.allocations_detail,
) -> dict[str, DataFrame]:
    """The whole run: ledger and a price table to cost report, declarables and staking income.

    Rows with a null amount or fee are quarantined, refids with two settled legs
    on one side and conflicting prices are recorded, the three result tables are
    written, and the lot-usage and lot-timing audits run on the written report;
    any violation fails the run. ``strategy`` is the lot-matching method (see
    ``LedgerModel``).
    """
    usable = ledger.usable_ledger(raw)
    # One aggregate per (account, refid) holds the single legs and marks the refids
    # that have several; only the legs of those are counted.
    _, by_ref, _, stake = in_parallel(
        lambda: sinks.write_table(ledger.ledger_rejects(raw), _path(out, "ledger_rejects")),
        lambda: sinks.write_table(ledger.single_legs(raw), _path(out, "legs_by_refid")),
        lambda: sinks.write_table(pricing.conflicting_prices(price_table), _path(out, "conflicting_prices")),
        lambda: sinks.write_table(staking.staking_rewards(usable, price_table), _path(out, "staking_rewards")),
    )
    several = by_ref.where("buy_legs > 1 or sell_legs > 1").select("account_id", "refid")
    counted = ledger.settled_legs(raw.join(several, ["account_id", "refid"], "left_semi"))
    sinks.write_table(ledger.multi_leg_refids(counted), _path(out, "multi_leg_refids"))
    tx = ledger.transactions_from_counts(by_ref)
    alloc = sinks.write_table(strategy(tx, blocks), _path(out, "allocations"))
    prices = pricing.distinct_prices(price_table)
    report = sinks.write_table(
        valuation.cost_report(valuation.report_detail(tx, alloc, prices)), _path(out, "cost_report")
    )
    decl = sinks.write_table(gains.declarables(report), _path(out, "declarables"))
    _fail_on_violations(report)
    return {"cost_report": report, "declarables": decl, "staking_rewards": stake, "transactions": tx}


def check_minute_keys(requests: DataFrame) -> None:
    """Fail when a request's minute key does not convert back to its floored time."""
    if pricing.audit_timestamps(requests).limit(1).count():
        raise AuditFailure("a price request's minute key does not match its ledger time")


def price_table_from_ticks(
    raw: DataFrame, pair_map: DataFrame, ticks: DataFrame, out: str, blocks: int | None = None, ties: Sequence[str] = ("id",)
) -> DataFrame:
    """Forward as-of price table for every usable ledger leg, written to ``out/prices``.

    Of trades at the same time, the first by the columns of ``ties`` counts.
    """
    requests = pricing.price_requests(ledger.usable_rows(raw))
    check_minute_keys(requests)
    table = pricing.forward_prices(requests, pair_map, blocks=blocks, firsts=pricing.earliest_tick_per_minute(ticks, ties))
    return sinks.write_table(table, _path(out, "prices"))


def price_table_from_bars(
    spark: SparkSession, raw: DataFrame, bars: DataFrame, bar_sources: DataFrame, out: str, blocks: int | None = None
) -> DataFrame:
    """Nearest-bar price table for every usable ledger leg, written to ``out/prices``."""
    requests = pricing.price_requests(ledger.usable_rows(raw))
    tagged = sinks.write_table(pricing.tagged_bars(spark, bars, bar_sources), _path(out, "bars"))
    table = pricing.nearest_prices(requests, tagged, blocks)
    return sinks.write_table(table, _path(out, "prices"))


def tax_report_from_files(
    spark: SparkSession, ledger_root: str, bar_root: str, bar_sources: DataFrame, out: str, blocks: int | None = None, **ledger_options: str
) -> dict[str, DataFrame]:
    """The whole run from raw files: ledger exports of all accounts and one-minute bar files.

    Each export's account is read from its path (see ``tables.read_ledger_exports``
    for ``ledger_options``). The typed ledger is saved first, and rows that lack a
    key are set aside in ``out/keyless_rows``; the rest is ``tax_report``.
    """
    exports = tables.read_ledger_exports(spark, ledger_root, **ledger_options)
    bars = tables.with_source_names(tables.read_bar_files(spark, bar_root), bar_sources)
    raw, bars = in_parallel(
        lambda: sinks.write_table(ledger.distinct_rows(exports), _path(out, "exports")),
        lambda: sinks.write_table(bars, _path(out, "bar_files")),
    )
    sinks.write_table(ledger.rows_without_keys(raw), _path(out, "keyless_rows"))
    prices = price_table_from_bars(spark, raw, bars, bar_sources, out, blocks)
    return tax_report(raw, prices, _path(out, "report"), blocks)


def complete_price_table(
    raw: DataFrame, saved: DataFrame, pair_map: DataFrame, ticks: DataFrame, bars: DataFrame, out: str, blocks: int | None = None
) -> DataFrame:
    """Saved prices with every gap filled from the nearest market record, written to ``out/prices``."""
    requests = pricing.price_requests(ledger.usable_rows(raw))
    check_minute_keys(requests)
    return sinks.write_table(pricing.completed_prices(requests, saved, pair_map, ticks, bars, blocks), _path(out, "prices"))


def staking_income_report(raw: DataFrame, price_table: DataFrame, out: str) -> DataFrame:
    """Staking rewards valued in EUR with per-asset totals, written to ``out/staking_rewards``."""
    usable = ledger.usable_ledger(raw)
    return sinks.write_table(staking.staking_rewards(usable, price_table), _path(out, "staking_rewards"))


EXPORTS = ("report", "declarables", "staking_rewards")


def export_reports(spark: SparkSession, raw: DataFrame, price_table: DataFrame, out: str) -> DataFrame:
    """Save cost report, declarables and staking rewards as Parquet tables and CSV files.

    Returns one row per output and format with the number of data rows read
    back from what was written.
    """
    results = tax_report(raw, price_table, _path(out, "tables"))
    named = {
        "report": results["cost_report"],
        "declarables": results["declarables"],
        "staking_rewards": results["staking_rewards"],
    }

    def export(name: str) -> list[tuple[str, str, int]]:
        table = named[name]
        csv_copy = sinks.write_csv(table, _path(out, f"csv/{name}"))
        return [(name, "table", table.count()), (name, "csv", csv_copy.count())]

    counts = [row for rows in in_parallel(*[lambda n=n: export(n) for n in EXPORTS]) for row in rows]
    return spark.createDataFrame(counts, "output string, format string, rows bigint")
