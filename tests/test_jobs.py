"""Whole jobs: the tax report writes its tables, audits them, and fails on violations."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lotledger.operators import fifo, ledger
from lotledger.plans import jobs
from lotledger.sources.tables import saved_price_table
from tests.golden import golden_ledger, golden_prices


def test_tax_report_writes_and_audits(spark):
    out = tempfile.mkdtemp(prefix="tax-report-test-")
    res = jobs.tax_report(golden_ledger(spark), saved_price_table(golden_prices(spark)), out, blocks=2)
    (d,) = res["declarables"].collect()
    assert d.gain == pytest.approx(5368.0)
    assert res["cost_report"].count() == 12 and res["staking_rewards"].count() == 2
    for name in ("ledger_rejects", "multi_leg_refids", "conflicting_prices", "cost_report", "declarables", "staking_rewards"):
        assert os.path.isdir(os.path.join(out, name))


def test_tax_report_fails_on_overdrawn_lots(spark):
    def overdrawing(tx, blocks):
        return fifo.allocations_detail(tx, blocks).withColumn("quantity", F.col("quantity") * 3)

    out = tempfile.mkdtemp(prefix="tax-report-test-")
    with pytest.raises(jobs.AuditFailure):
        jobs.tax_report(golden_ledger(spark), saved_price_table(golden_prices(spark)), out, strategy=overdrawing)


def test_report_export_counts(spark):
    out = tempfile.mkdtemp(prefix="export-test-")
    counts = {(r.output, r.format): r.rows for r in
              jobs.export_reports(spark, golden_ledger(spark), saved_price_table(golden_prices(spark)), out).collect()}
    assert counts == {("report", "table"): 12, ("report", "csv"): 12, ("declarables", "table"): 1,
                      ("declarables", "csv"): 1, ("staking_rewards", "table"): 2, ("staking_rewards", "csv"): 2}


def test_single_legs_count_repeats_once(spark):
    raw = golden_ledger(spark)
    leg = raw.where("txid is not null and amount > 0 and fee is not null").limit(1)
    other = leg.withColumns({"subtype": F.lit(None).cast("string"), "aclass": F.lit("x")})
    swapped = leg.withColumns({"subtype": F.lit("x"), "aclass": F.lit(None).cast("string")})
    for rows in (raw, raw.unionByName(raw), raw.unionByName(other).unionByName(swapped)):
        legs = [F.least(F.col(c), F.lit(2)).alias(c) for c in ("buy_legs", "sell_legs")]
        expected = ledger.legs_by_refid(ledger.settled_legs(rows)).select("account_id", "refid", *legs, "b", "s")
        assert sorted(map(str, ledger.single_legs(rows).collect())) == sorted(map(str, expected.collect()))
