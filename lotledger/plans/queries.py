"""Named queries over a folder of input tables, each a function of (spark, folder).

The folder holds one Parquet file per table: ``ledger_entries``,
``saved_prices``, ``trade_ticks``, ``tick_payloads``, ``ohlc_bars``,
``pair_map`` and ``bar_sources``. Each function reads what it needs with the
fixed schemas and returns the result DataFrame; jobs that save tables write
them under a new folder inside the shared checkpoint folder
(``spark.checkpoint.dir``) and return the saved rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import average_cost, fifo, gains, ledger, lifo, pricing, staking, valuation
from lotledger.plans import jobs
from lotledger.plans.model import LedgerModel
from lotledger.session import run_folder
from lotledger.sources import sinks, tables, ticks_json


def _model(spark: SparkSession, folder: str) -> LedgerModel:
    return LedgerModel(tables.read_ledger(spark, folder))


def _saved(spark: SparkSession, folder: str) -> DataFrame:
    return tables.saved_price_table(tables.read_saved_prices(spark, folder))


def _report_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).report_detail(_saved(spark, folder))


# Ledger loading and pairing


def ledger_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw ledger row without subtype, aclass and balance, marked 'buy' or 'sell' by the sign of its amount."""
    return ledger.ledger_sides(tables.read_ledger(spark, folder))


def settled_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable legs that carry a transaction id."""
    return _model(spark, folder).settled


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ledger rows quarantined for a missing amount or fee, with the reason."""
    return ledger.ledger_rejects(tables.read_ledger(spark, folder))


def multi_leg_refids(spark: SparkSession, folder: str) -> DataFrame:
    """Refids with two or more settled legs on one side; they cannot be paired and are left out."""
    return ledger.multi_leg_refids(_model(spark, folder).settled)


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each settled buy leg paired with the sell leg of its refid, with the charged fee and its percentage."""
    return _model(spark, folder).transactions


def fee_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Both legs' fees per transaction, the one charged, and the buy-leg fee dropped when both carry one."""
    return ledger.fee_selection(_model(spark, folder).settled)


def assets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct assets each account's usable ledger touches, flagged when staked."""
    return ledger.assets(_model(spark, folder).usable)


def audit_leg_times(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose buy and sell legs carry different times, with the gap in microseconds."""
    return ledger.audit_leg_times(_model(spark, folder).settled)


def net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Net quantity per account and asset from settled legs (amount minus fee)."""
    return ledger.net_positions(_model(spark, folder).settled)


def pending_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a transaction id, and whether a settled row of the same refid and asset exists."""
    return ledger.pending_entries(_model(spark, folder).usable)


def missing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Legs whose opening balance nothing before them explains: holdings or movements that the exports leave out."""
    return ledger.missing_history(tables.read_ledger(spark, folder))


# Lot matching


def fifo_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each disposal matched to the oldest earlier acquisition lots of its account and asset, first in, first out."""
    return _model(spark, folder).allocations


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with its lot allocations and the share of the sale each lot covers."""
    return _model(spark, folder).inventory


def open_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition lots with quantity left after all disposals: the unsold stock."""
    m = _model(spark, folder)
    return fifo.open_lots(m.saved_transactions, m.allocations)


def unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Disposals that found no earlier lot at all."""
    m = _model(spark, folder)
    return fifo.unmatched_sales(m.saved_transactions, m.allocations)


def sale_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold asset, how many disposals lots covered fully, partly or not at all."""
    m = _model(spark, folder)
    return fifo.sale_coverage_summary(m.saved_transactions, m.allocations)


def audit_lot_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Lots that give away more than they acquired, or that no transaction defines."""
    m = _model(spark, folder)
    return fifo.audit_lot_usage(m.saved_transactions, m.allocations)


def audit_lot_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Allocations whose lot was not acquired strictly before the sale it funds."""
    return fifo.audit_lot_timing(_model(spark, folder).inventory)


def audit_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Disposals whose lots fall short of the quantity sold, and by how much."""
    m = _model(spark, folder)
    return fifo.audit_shortfalls(m.saved_transactions, m.allocations)


# Pricing


def pair_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger asset resolved to its market pair, marked 'market', 'fiat' or 'unknown'."""
    return pricing.pair_lookup(tables.read_ledger(spark, folder), tables.read_pair_map(spark, folder))


def unknown_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger asset codes the pair map does not know, with row and account counts."""
    return pricing.unknown_assets(tables.read_ledger(spark, folder), tables.read_pair_map(spark, folder))


def price_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One (asset, minute) price request per distinct ledger leg, settled or not."""
    return _model(spark, folder).requests


def audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose minute key does not convert back to the ledger time floored to the minute."""
    return pricing.audit_timestamps(_model(spark, folder).requests)


def tick_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trade-endpoint responses decoded into typed trade rows."""
    return ticks_json.decode_ticks(tables.read_payloads(spark, folder))


def earliest_tick_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """The first trade of each pair in each minute, which forward pricing uses."""
    return pricing.earliest_tick_per_minute(tables.read_ticks(spark, folder))


def price_forward_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger leg priced with the first trade of its pair at or after the start of its minute."""
    return pricing.forward_prices(
        _model(spark, folder).requests, tables.read_pair_map(spark, folder), tables.read_ticks(spark, folder)
    )


def bars_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars tagged with every asset their file serves, plus the fixed fiat bar."""
    return pricing.tagged_bars(spark, tables.read_bars(spark, folder), tables.read_bar_sources(spark, folder))


def price_nearest_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger leg priced with the close of the nearest one-minute bar, with the distance."""
    return pricing.nearest_prices(_model(spark, folder).requests, bars_tagged(spark, folder))


def saved_prices_scan(spark: SparkSession, folder: str) -> DataFrame:
    """A saved price table read with its schema, without its unnamed index column."""
    return _saved(spark, folder)


def distinct_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One saved price per asset and exact time; keys with conflicting prices are left out."""
    return pricing.distinct_prices(_saved(spark, folder))


def conflicting_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-time keys that carry two or more different saved prices."""
    return pricing.conflicting_prices(_saved(spark, folder))


def price_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset, how far nearest-bar prices lie from the ledger times they price."""
    return pricing.price_staleness(price_nearest_asof(spark, folder))


def unlisted_asset_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Job: write prices of assets without a market pair, taken from the accounts' own trades against euros."""
    m = _model(spark, folder)
    table = pricing.prices_from_own_trades(m.usable, m.saved_transactions, tables.read_pair_map(spark, folder))
    return sinks.write_table(table, f"{run_folder(spark, 'unlisted_asset_prices')}/prices")


def price_fetch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and minutes whose trades still have to be fetched to price the ledger, with the requests each serves."""
    wanted = pricing.unpriced_minutes(_model(spark, folder).requests, _saved(spark, folder), tables.read_pair_map(spark, folder))
    # Only responses that could answer a wanted minute are parsed.
    responses = tables.read_payloads(spark, folder).join(wanted.select("pair", "since"), ["pair", "since"], "left_semi")
    return wanted.join(ticks_json.answered_requests(responses), ["pair", "since"], "left_anti")


# Valuation and gains


def priced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with the prices of their bought, sold and fee assets at their exact time."""
    return _model(spark, folder).priced_transactions(_saved(spark, folder))


def cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every allocation valued in EUR: proceeds, disposal fee, cost basis, lot fee share and per-sale totals."""
    return valuation.cost_report(_report_detail(spark, folder))


def sale_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: proceeds, disposal fee, summed basis and lot fees, and lot count."""
    return valuation.sale_cost_totals(_report_detail(spark, folder))


def disposal_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxable disposal with its proceeds, costs and fee-free gain."""
    return gains.disposal_gains(_report_detail(spark, folder))


def holding_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and sold asset, the last disposal time and the earliest lot time used."""
    return gains.holding_dates(_report_detail(spark, folder))


def asset_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated proceeds, fees and costs of declarable disposals per account and sold asset."""
    return gains.asset_totals(_report_detail(spark, folder))


def declarables(spark: SparkSession, folder: str) -> DataFrame:
    """Declarable realised gain per account and sold asset under the established report rules."""
    return gains.declarables(_report_detail(spark, folder))


def declarables_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Declarable gain with lot-share fees, the disposal fee subtracted and each sale counted once."""
    return gains.declarables_corrected(_report_detail(spark, folder))


def gains_by_sale_year(spark: SparkSession, folder: str) -> DataFrame:
    """Realised gains per account, sold asset and calendar year of the sale."""
    return gains.gains_by_sale_year(_report_detail(spark, folder))


def swap_disposals(spark: SparkSession, folder: str) -> DataFrame:
    """Crypto-to-crypto swaps declared as disposals, with their EUR proceeds and basis."""
    return gains.swap_disposals(_report_detail(spark, folder), tables.read_pair_map(spark, folder))


def fee_costs_by_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Trading fees per account and fee asset, in units and in EUR at the trade's price."""
    return valuation.fee_costs_by_asset(priced_transactions(spark, folder))


def unpriced_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose bought asset or charged fee has no usable price."""
    return valuation.unpriced_legs(priced_transactions(spark, folder))


def corrected_gains_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and year of the sale, gains under the corrected accounting rules."""
    return gains.corrected_gains_by_year(_report_detail(spark, folder))


def dropped_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and bought asset, the buy-leg fees lost when both legs of a trade carry a fee."""
    return valuation.dropped_fees(_model(spark, folder).settled, pricing.distinct_prices(_saved(spark, folder)))


def year_end_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, asset and year end, the unsold lots and their acquisition cost."""
    m = _model(spark, folder)
    prices = pricing.distinct_prices(_saved(spark, folder))
    return valuation.year_end_holdings(m.saved_transactions, m.allocations, prices)


def gains_by_holding_period(spark: SparkSession, folder: str) -> DataFrame:
    """Gains per account, sold asset and year, split by whether the lots sold were held for more than a year."""
    return gains.gains_by_holding_period(_report_detail(spark, folder))


def wash_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at a loss whose asset the account also bought within 30 days before or after."""
    m = _model(spark, folder)
    return gains.wash_sales(m.report_detail(_saved(spark, folder)), m.saved_transactions)


def strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Declarable gains per account, sold asset and year under first-in-first-out and last-in-first-out matching."""
    m, prices = _model(spark, folder), pricing.distinct_prices(_saved(spark, folder))
    methods = {"fifo": m.allocations_detail, "lifo": lifo.allocations_detail(m.saved_transactions).checkpoint(eager=True)}
    return gains.compare_methods({n: valuation.report_detail(m.saved_transactions, a, prices) for n, a in methods.items()})


def average_cost_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxable disposal's gain when every account's holdings of an asset form one pool at average cost."""
    prices = pricing.distinct_prices(_saved(spark, folder))
    return average_cost.average_cost_gains(_model(spark, folder).saved_transactions, prices)


def realised_vs_unrealised(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and year, the realised gain next to the change in unrealised gain of the year-end holdings."""
    m, prices = _model(spark, folder), pricing.distinct_prices(_saved(spark, folder))
    report = valuation.report_detail(m.saved_transactions, m.allocations_detail, prices)
    return valuation.realised_vs_unrealised(
        m.saved_transactions, m.allocations, prices, bars_tagged(spark, folder), gains.gains_by_sale_year(report)
    )


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and asset, why the unsold lots differ from what the ledger says is held."""
    m = _model(spark, folder)
    return ledger.stock_reconciliation(m.settled, m.saved_transactions, m.allocations)


# Staking


def staking_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Each staking reward valued in EUR, with the total of its account and asset."""
    return staking.staking_rewards(_model(spark, folder).usable, _saved(spark, folder))


def staking_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Staking income per account and staked asset."""
    return staking.staking_totals(_model(spark, folder).usable, _saved(spark, folder))


def staking_income_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Staking income per account, staked asset and calendar month."""
    return staking.staking_income_by_month(_model(spark, folder).usable, _saved(spark, folder))


# Jobs that write tables


def ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Job: write the typed ledger table, with rejects and multi-leg refids aside."""
    return jobs.ingest_ledger(tables.read_ledger(spark, folder), run_folder(spark, "ledger_ingest"))


def tick_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Job: write the decoded trade table, with failed responses in a rejects table."""
    return jobs.ingest_tick_payloads(tables.read_payloads(spark, folder), run_folder(spark, "tick_payload_ingest"))


def tax_report_from_saved_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the whole run from ledger and saved prices to written, audited report tables; returns the declarables."""
    out = run_folder(spark, "tax_report_from_saved_prices")
    return jobs.tax_report(tables.read_ledger(spark, folder), _saved(spark, folder), out)["declarables"]


def price_table_from_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Job: write the forward as-of price table of every ledger leg."""
    return jobs.price_table_from_ticks(
        tables.read_ledger(spark, folder),
        tables.read_pair_map(spark, folder),
        tables.read_ticks(spark, folder),
        run_folder(spark, "price_table_from_ticks"),
    )


def price_table_from_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Job: price every ledger leg from stored trade-endpoint responses, setting unusable responses aside."""
    payloads, out = tables.read_payloads(spark, folder), run_folder(spark, "price_table_from_payloads")
    sinks.write_table(ticks_json.payload_rejects(payloads), f"{out}/rejects")
    trades = ticks_json.decode_ticks(payloads).where("price is not null and time is not null")
    last = F.coalesce("id", F.lit(2**63 - 1))
    return jobs.price_table_from_ticks(
        tables.read_ledger(spark, folder), tables.read_pair_map(spark, folder), trades.withColumn("id", last), f"{out}/priced",
        ties=("id", "request_id", "position"),
    )


def price_table_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Job: write a price for every ledger leg, keeping saved prices and filling gaps from the nearest trade or bar."""
    return jobs.complete_price_table(
        tables.read_ledger(spark, folder), _saved(spark, folder), tables.read_pair_map(spark, folder), tables.read_ticks(spark, folder),
        bars_tagged(spark, folder), run_folder(spark, "price_table_completed"),
    )


def price_table_from_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Job: write the nearest-bar price table of every ledger leg."""
    return jobs.price_table_from_bars(
        spark,
        tables.read_ledger(spark, folder),
        tables.read_bars(spark, folder),
        tables.read_bar_sources(spark, folder),
        run_folder(spark, "price_table_from_bars"),
    )


def tax_report_from_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the whole run priced from archived trades; returns the declarables."""
    out = run_folder(spark, "tax_report_from_ticks")
    raw = tables.read_ledger(spark, folder)
    prices = jobs.price_table_from_ticks(
        raw, tables.read_pair_map(spark, folder), tables.read_ticks(spark, folder), out
    )
    return jobs.tax_report(raw, prices, out + "/report")["declarables"]


def tax_report_from_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the whole run priced from one-minute bars; returns the declarables."""
    out = run_folder(spark, "tax_report_from_bars")
    raw = tables.read_ledger(spark, folder)
    prices = jobs.price_table_from_bars(
        spark, raw, tables.read_bars(spark, folder), tables.read_bar_sources(spark, folder), out
    )
    return jobs.tax_report(raw, prices, out + "/report")["declarables"]


def staking_income_report(spark: SparkSession, folder: str) -> DataFrame:
    """Job: write the valued staking rewards."""
    return jobs.staking_income_report(
        tables.read_ledger(spark, folder), _saved(spark, folder), run_folder(spark, "staking_income_report")
    )


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Job: save report, declarables and staking rewards as tables and CSV files; returns row counts."""
    return jobs.export_reports(
        spark, tables.read_ledger(spark, folder), _saved(spark, folder), run_folder(spark, "report_export")
    )
