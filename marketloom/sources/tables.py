"""Read the project tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketloom.schemas import TABLES

# Raw tables whose rows carry text or vectors to parse; small dimension
# tables (the security master, the questions) are joined or broadcast as read.
SPREAD_TABLES = {"ohlc_rows", "quote_lines", "news_pages", "chunk_vectors", "filing_files",
                 "eps_responses"}


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema.

    A fixed schema avoids a footer-inference pass over every file at scale and
    pins the types the jobs rely on.  Only the columns a plan uses are read:
    the Parquet scan prunes the rest, also below the repartition below.

    With ``spread``, a table whose files split into fewer scan partitions
    than the cluster has cores (a small table, or one large row group) is
    spread round-robin over twice the default parallelism, so per-row text
    work is not left to one task.  A large table already has many splits and
    is returned unchanged, without a shuffle.
    """
    df = spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return spread_rows(df) if spread and name in SPREAD_TABLES else df


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` in at least twice as many partitions as the cluster has cores."""
    target = df.sparkSession.sparkContext.defaultParallelism * 2
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
