"""Every query with reference SQL against DuckDB, on the dirty tables and the smallest scale."""

from __future__ import annotations

import os

import pytest

from lotledger.plans import queries
from lotledger.plans.reference_sql import REFERENCE_SQL
from tests.compare import compare

# The dirty tables (nulls, repeats, repeated keys) run every query; the
# smallest scale runs the headline chain.
HEADLINE = [
    "transactions", "fifo_allocations", "cost_report", "declarables", "declarables_corrected",
    "price_forward_asof", "price_nearest_asof", "staking_rewards", "tax_report_from_saved_prices",
]
CASES = [("odd", n) for n in sorted(REFERENCE_SQL)] + [("sf0.001", n) for n in HEADLINE]


@pytest.mark.parametrize("tables,name", CASES)
def test_matches_reference(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    problems = compare(getattr(queries, name)(spark, folder), folder, REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)
