"""ordered_scan against straightforward running aggregates."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotledger.operators.scan import RunningAgg, ordered_scan


def test_running_aggregates_match_python(spark):
    rng = random.Random(5)
    rows = []
    for g in range(4):
        n = 200 if g == 0 else rng.randint(1, 30)  # group 0 is much larger than the rest
        for i in range(n):
            v = rng.randint(-5, 5)
            rows.append((f"g{g}", i, v, None if rng.random() < 0.6 else rng.randint(0, 99)))
    df = spark.createDataFrame(rows, "g string, pos int, v int, tag int")
    out = ordered_scan(
        df,
        ["g"],
        ["pos"],
        [
            RunningAgg("s", "sum", F.col("v"), cast="bigint"),
            RunningAgg("s_ex", "sum", F.col("v"), inclusive=False, cast="bigint"),
            RunningAgg("lo", "min", F.col("v")),
            RunningAgg("ms", "minsum", F.col("v"), cast="bigint"),
            RunningAgg("ms_ex", "minsum", F.col("v"), inclusive=False, cast="bigint"),
            RunningAgg("last_tag", "last", F.col("tag")),
            RunningAgg("next_tag", "last", F.col("tag"), reverse=True),
            RunningAgg("prev_tag", "last", F.col("tag"), inclusive=False),
        ],
        blocks=5,
    ).collect()
    got = {(r.g, r.pos): r for r in out}
    by_group = {}
    for g, pos, v, tag in rows:
        by_group.setdefault(g, []).append((pos, v, tag))
    for g, items in by_group.items():
        s, lo, ms, last = 0, None, None, None
        for idx, (pos, v, tag) in enumerate(items):
            r = got[(g, pos)]
            assert r.s_ex == s and r.ms_ex == ms and r.prev_tag == last
            s += v
            lo = v if lo is None else min(lo, v)
            ms = s if ms is None else min(ms, s)
            last = tag if tag is not None else last
            nxt = next((t for _, _, t in items[idx:] if t is not None), None)
            assert (r.s, r.lo, r.ms, r.last_tag, r.next_tag) == (s, lo, ms, last, nxt)


def test_one_direction_scans_cross_blocks(spark):
    # One large group spread over many blocks, scanned forward only and backward only.
    rows = [("g", i, i % 7 - 3) for i in range(300)] + [("h", i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, pos int, v int")
    fwd = ordered_scan(df, ["g"], ["pos"], [RunningAgg("s", "sum", F.col("v"), cast="bigint")], blocks=6).collect()
    rev = ordered_scan(
        df, ["g"], ["pos"], [RunningAgg("r", "sum", F.col("v"), reverse=True, cast="bigint")], blocks=6
    ).collect()
    for out, col, forward in ((fwd, "s", True), (rev, "r", False)):
        got = {(r.g, r.pos): r[col] for r in out}
        for g in ("g", "h"):
            vals = [(p, v) for gg, p, v in rows if gg == g]
            run = 0
            seq = vals if forward else list(reversed(vals))
            for p, v in seq:
                run += v
                assert got[(g, p)] == run
