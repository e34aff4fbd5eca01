"""Typed readers of the input tables.

Tables are read by column name and cast to the fixed schemas in
``lotledger.schemas``, so a file with extra columns or another column order
reads the same. Parquet readers keep Spark's predicate and column pushdown:
the projection below is a plain ``select`` of casts that Catalyst folds into
the scan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger import schemas


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables (``schemas.TABLES``) from ``folder/name.parquet``."""
    return _typed(spark.read.parquet(table_path(folder, name)), schemas.TABLES[name])


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_entries")


def read_saved_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_prices")


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_ticks")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_payloads")


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ohlc_bars")


def read_pair_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_map")


def read_bar_sources(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_sources")


def _data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """The files with rows at any depth under ``path``, found one by one as they are asked for."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for top in fs.globStatus(root) or []:
        files, start = fs.listFiles(top.getPath(), True), len(top.getPath().toString())
        while files.hasNext():
            file = files.next()
            name = file.getPath().toString()
            if file.getLen() and not re.search("/[_.]", name[start:]):
                # Readers take these characters for a pattern.
                yield re.sub(r"([][{}*?\\])", r"\\\1", name)


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders; by default there is a task for each, which costs more than the listing."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _read_csv(spark: SparkSession, path: str, texts: tuple[str, ...] = ()) -> DataFrame:
    """CSV files with a header at any depth under ``path``, as text; empty fields, quoted or not, are null.

    Quoted empty fields of the columns ``texts`` are empty text instead. All files must have the same header, or the read fails. Quotes inside a
    quoted field are doubled, as in the exchange's exports.
    """
    options = {"header": True, "escape": '"', "nullValue": None, "recursiveFileLookup": True, "enforceSchema": False}
    reader = spark.read.options(**options)
    # One file's header is enough: without a schema, Spark would list every file once more to find it.
    headers = (reader.csv(file).columns for file in _data_files(spark, path))
    columns = next(filter(None, headers), None)
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    with _few_listing_tasks(spark):
        raw = reader.csv(path)
    filled = [F.col(f"`{c}`") if c in texts else F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in raw.columns]
    return raw.select(*filled, F.col("_metadata.file_path").alias("_file"))


def _below(root: str, path: Column) -> Column:
    """The path of a scanned file relative to ``root``, with its name's own characters."""
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    prefix = "file:" + os.path.abspath(root).rstrip("/") + "/" if "://" not in root else root.rstrip("/") + "/"
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 20)).otherwise(plain)


def read_ledger_csv(spark: SparkSession, path: str, account_id: int | None = None) -> DataFrame:
    """Ledger exports as CSV with a header row, read with the fixed ledger schema.

    An exchange's own export names no account, so its ``account_id`` is an
    argument; it is required when the file has no such column. Empty fields,
    quoted or not, are read as null, as on pending entries; only the type, subtype
    and class of an entry may be empty text.
    """
    raw = _read_csv(spark, path, texts=("type", "subtype", "aclass"))
    if account_id is not None:
        raw = raw.withColumn("account_id", F.lit(account_id).cast("long"))
    elif "account_id" not in raw.columns:
        raise ValueError("the ledger file names no account: pass account_id")
    return _typed(raw, schemas.LEDGER)


def read_ledger_exports(spark: SparkSession, root: str, account_pattern: str = r"account_id=(\d+)") -> DataFrame:
    """All accounts' ledger exports at any depth under ``root``, in one scan.

    An account may have any number of files. Its id is the first group of
    ``account_pattern`` in the file's path below ``root``; rows of files without a
    match get a null ``account_id``.
    """
    raw = _read_csv(spark, root)
    account = F.regexp_extract(_below(root, F.col("_file")), account_pattern, 1).try_cast("long")
    return _typed(raw.withColumn("account_id", account), schemas.LEDGER)


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved price CSV; an unnamed leading index column, if present, is dropped."""
    return _typed(_read_csv(spark, path), schemas.PRICE_TABLE)


def read_bar_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Headerless one-minute bar files at any depth under ``root``, with ``file_name`` relative to ``root``.

    All files are read in one scan; the file each row came from is taken from
    the scan's hidden ``_metadata.file_path`` column, so bars can be tagged by
    joining ``bar_sources`` on ``file_name``.
    """
    files = spark.read.schema(schemas.BAR_FILE).option("header", False)
    raw = files.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).csv(root)
    return raw.select(_below(root, F.col("_metadata.file_path")).alias("file_name"), *[f.name for f in schemas.BAR_FILE.fields])


def with_source_names(bars: DataFrame, bar_sources: DataFrame) -> DataFrame:
    """Bars read from files, with ``file_name`` as ``bar_sources`` has it, wherever the files lie.

    A file belongs to the source whose name its path ends with. Where no other
    source has the same last part, that part alone decides, so files may also have
    been moved out of their folders. Files of no source are left out.
    """
    last = F.element_at(F.split("file_name", "/"), -1)
    names = bar_sources.select("file_name").distinct().select(F.col("file_name").alias("known"), last.alias("last"))
    alone = names.groupBy("last").agg(F.count("*").alias("sharing"))
    names = names.join(alone, "last")
    ends = F.concat(F.lit("/"), "file_name").endswith(F.concat(F.lit("/"), "known"))
    found = bars.withColumn("last", last).join(F.broadcast(names), "last").where((F.col("sharing") == 1) | ends)
    return found.select(F.col("known").alias("file_name"), *[c for c in bars.columns if c != "file_name"])


def saved_price_table(saved_prices: DataFrame) -> DataFrame:
    """Saved prices as a price table: the unnamed index column is dropped, values unchanged."""
    return saved_prices.select(*[f.name for f in schemas.PRICE_TABLE.fields])
