"""Round trips through the CSV readers and writers."""

from __future__ import annotations

import os
import tempfile

import pytest

from lotledger.operators import ledger, pricing
from lotledger.sources import sinks, tables
from tests.golden import golden_ledger, golden_prices


def test_ledger_and_price_csv_round_trip(spark):
    out = tempfile.mkdtemp(prefix="io-test-")
    ledger = golden_ledger(spark)
    sinks.write_csv(ledger, os.path.join(out, "ledger"), order_by=["refid", "txid"])
    back = tables.read_ledger_csv(spark, os.path.join(out, "ledger"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, ledger.collect()), key=str)
    prices = tables.saved_price_table(golden_prices(spark))
    sinks.write_csv(prices, os.path.join(out, "prices"))
    again = tables.read_price_csv(spark, os.path.join(out, "prices"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, prices.collect()), key=str)


def test_bar_files_are_tagged_per_file(spark):
    root = tempfile.mkdtemp(prefix="bars-test-")
    rows = {"ohlcvt/eth.csv": [(60, 1.0, 2.0, 0.5, 1.5, 3.0, 2)], "ohlcvt/ada.csv": [(120, 0.3, 0.4, 0.2, 0.35, 10.0, 4)],
            "flat.csv": [(180, 1.0, 1.0, 1.0, 1.0, 1.0, 1)], "a/b/deep.csv": [(240, 2.0, 2.0, 2.0, 2.0, 1.0, 1)]}
    for name, bars in rows.items():
        os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as fh:
            fh.writelines(",".join(str(v) for v in b) + "\n" for b in bars)
    bars = tables.read_bar_files(spark, root)
    assert sorted((r.file_name, r.timestamp, r.close) for r in bars.collect()) == [
        ("a/b/deep.csv", 240, 2.0), ("flat.csv", 180, 1.0), ("ohlcvt/ada.csv", 120, 0.35), ("ohlcvt/eth.csv", 60, 1.5)]
    sources = spark.createDataFrame([("XETH", "ohlcvt/eth.csv"), ("ADA", "ohlcvt/ada.csv"), ("ADA.S", "ohlcvt/ada.csv")],
                                    "asset string, file_name string")
    tagged = pricing.tagged_bars(spark, bars, sources)
    assert sorted((r.asset, r.timestamp) for r in tagged.collect()) == [
        ("ADA", 120), ("ADA.S", 120), ("XETH", 60), ("ZEUR", 1000)]


def test_exported_ledger_without_account_ids(spark, tmp_path):
    """A made-up export: quoted fields, no account column, and a pending copy of the deposit."""
    rows = [
        '"txid","refid","time","type","subtype","aclass","asset","amount","fee","balance"',
        '"","R1","2021-03-01 10:00:00","deposit","","currency","XETH","5.0","0.0",""',
        '"T1","R1","2021-03-01 10:05:00","deposit","","currency","XETH","5.0","0.0","5.0"',
        '"T2","","2021-03-01 10:06:00","deposit","","currency","XETH","1.0","0.0","6.0"',
    ]
    (tmp_path / "ledger.csv").write_text("\n".join(rows) + "\n")
    raw = tables.read_ledger_csv(spark, str(tmp_path / "ledger.csv"), account_id=7)
    legs = ledger.settled_legs(raw).collect()
    assert [(r.account_id, r.txid, r.refid, float(r.amount)) for r in legs] == [(7, "T1", "R1", 5.0)]
    assert [(r.txid, r.missing) for r in ledger.rows_without_keys(raw).collect()] == [("T2", "refid")]
    with pytest.raises(ValueError):
        tables.read_ledger_csv(spark, str(tmp_path / "ledger.csv"))


def test_exports_of_many_accounts_with_empty_fields(spark, tmp_path):
    """Made-up exports in nested folders: empty fields with and without quotes, spaces and quotes inside values."""
    header = "txid,refid,time,type,subtype,aclass,asset,amount,fee,balance\n"
    files = {
        "account_id=5/2021/first half.csv": '"T1","R1","2021-03-01 10:05:00.25","trade","","currency","XETH","5.0","0.0","5.0"\n',
        "account_id=5/b+c%20d.csv": '"T2","R2","","trade","","currency","XETH","1.0","",""\nT3,R3,,trade,,currency,,,,\n',
        "account_id=6/x.csv": '"T4"," R ""4"" ","2021-03-02 00:00:00","trade","","currency","ADA.S","1.0","0.0","1.0"\n',
        "stray.csv": '"T5","R5","2021-03-02 00:00:00","trade","","currency","ADA","1.0","0.0","1.0"\n',
    }
    for name, rows in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(header + rows)
    raw = tables.read_ledger_exports(spark, str(tmp_path))
    found = {r.txid: r for r in raw.collect()}
    assert {t: r.account_id for t, r in found.items()} == {"T1": 5, "T2": 5, "T3": 5, "T4": 6, "T5": None}
    assert found["T4"].refid == ' R "4" ' and found["T1"].subtype is None and found["T1"].time.microsecond == 250_000
    assert found["T2"].time is found["T2"].fee is found["T3"].asset is found["T3"].amount is None
    assert [r.txid for r in ledger.usable_ledger(raw).orderBy("txid").collect()] == ["T1", "T4"]
    assert {r.txid: r.missing for r in ledger.rows_without_keys(raw).collect()} == {"T2": "time", "T3": "asset,time", "T5": "account_id"}


def test_many_exports_are_listed_by_few_tasks(spark, tmp_path):
    """Made-up exports of one row each, a folder for every account."""
    for account in range(60):
        (tmp_path / f"account_id={account}").mkdir()
        (tmp_path / f"account_id={account}/ledger.csv").write_text(f"txid,refid,time,type,subtype,aclass,asset,amount,fee,balance\nT{account},,,,,,,,,\n")
    spark.sparkContext.setJobGroup("listing", "listing")
    raw = tables.read_ledger_exports(spark, str(tmp_path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert 0 < sum(status.getStageInfo(s).numTasks for s in stages) < 60
    assert sorted((r.account_id, r.txid) for r in raw.collect()) == [(i, f"T{i}") for i in range(60)]


def test_export_in_a_folder_named_like_a_pattern(spark, tmp_path):
    (tmp_path / "a [old] {x}*").mkdir()
    (tmp_path / "a [old] {x}*/7.csv").write_text("txid,refid,time,type,subtype,aclass,asset,amount,fee,balance\nT1,,,,,,,,,\n")
    raw = tables.read_ledger_exports(spark, str(tmp_path), account_pattern=r"(\d+)\.csv")
    assert [(r.account_id, r.txid) for r in raw.collect()] == [(7, "T1")]


def test_saved_prices_with_quoted_empty_fields(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(',refid,time,asset,price,time_delta,time_nearest\n0,"R1","2021-01-01 00:00:00","XETH","","",""\n')
    assert [(r.refid, r.price, r.time_nearest) for r in tables.read_price_csv(spark, str(tmp_path)).collect()] == [("R1", None, None)]


def test_bar_files_are_found_wherever_they_lie(spark, tmp_path):
    for name in ("my pair.csv", "old/ohlcvt/a+b%.csv", "x/same.csv", "y/same.csv", "other.csv"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("60,1,2,0.5,1.5,3,2\n")
    names = ["ohlcvt/my pair.csv", "ohlcvt/a+b%.csv", "x/same.csv", "z/same.csv"]
    sources = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "asset string, file_name string")
    bars = tables.with_source_names(tables.read_bar_files(spark, str(tmp_path)), sources)
    assert sorted(r.file_name for r in bars.collect()) == sorted(names[:3])


def test_ordered_output_lies_in_its_files_in_order(spark, tmp_path):
    rows = spark.range(5000).selectExpr("(id * 7919) % 5000 as refid", "id as value").repartition(7)
    # Without this, so few rows would be written as one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_table(rows, str(tmp_path / "t"), order_by=["refid"])
        sinks.write_csv(rows, str(tmp_path / "c"), order_by=["refid"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for kind in ("t", "c"):
        files = sorted((tmp_path / kind).glob("part-*"))
        read = spark.read.parquet if kind == "t" else spark.read.option("header", True).csv
        found = [int(r.refid) for f in files for r in read(str(f)).coalesce(1).collect()]
        assert len(files) > 1 and found == list(range(5000))
