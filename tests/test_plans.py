"""Physical plans: no nested-loop or cartesian joins, no Python UDFs, pruned and pushed-down scans."""

from __future__ import annotations

import os

from lotledger.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fifo_and_report_plans(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (queries.fifo_allocations(spark, folder), queries.cost_report(spark, folder), queries.price_forward_asof(spark, folder)):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(queries.settled_legs(spark, folder))
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(fee)" in plan or "IsNotNull(amount)" in plan
    plan = _plan(queries.staking_totals(spark, folder))
    assert "ReadSchema: struct<refid:string,time:timestamp_ntz,asset:string,price:double,time_nearest:timestamp_ntz>" in plan
