"""Writers of result tables (Parquet) and CSV copies with a header row.

Results are written to a folder and read back, which both saves them and cuts
the lineage: later steps and audits read the saved rows rather than recompute
the plan that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, order_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and return the saved rows.

    ``order_by`` writes the rows globally sorted (a range-partitioned sort), for
    readers that expect files in key order.
    """
    w = (df.orderBy(*order_by) if order_by else df).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header row and return it read back with the same schema."""
    (df.orderBy(*order_by) if order_by else df).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv``: quoted empty strings stay empty, unquoted empty fields are null."""
    return spark.read.options(**_CSV_OPTIONS).option("nullValue", None).schema(schema).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark's Hadoop configuration can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
