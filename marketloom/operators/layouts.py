"""Compare storage layouts of the bar table by size and by how fast they serve its usual reads."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import utc_date
from marketloom.sources.bar_files import compact_bars, current_layout_path

DIVISIONS: dict[str, Callable[[Column], Column]] = {
    "day": lambda day: day, "week": lambda day: F.trunc(day, "week"), "month": lambda day: F.trunc(day, "month")}
SCHEMA = "layout string, read string, rows long, volume long, stored_bytes long, seconds double"


def _latest_day(bars: DataFrame, division: str | None) -> DataFrame:
    """Bars of the latest UTC day; the division's column lets the scan skip other folders."""
    day = F.lit(bars.agg(utc_date(F.max("time"))).first()[0])
    wanted = bars.where(utc_date("time") == day)
    return wanted.where(F.col(division) == DIVISIONS[division](day)) if division else wanted


def _busiest_symbol(bars: DataFrame, division: str | None) -> DataFrame:
    symbol = bars.groupBy("symbol").count().orderBy(F.desc("count"), "symbol").first()["symbol"]
    return bars.where(F.col("symbol") == symbol)


def _newest_bars(bars: DataFrame, division: str | None) -> DataFrame:
    return bars.groupBy("symbol").agg(F.max_by(F.struct(*bars.columns), "time").alias("bar")).select("bar.*")


READS = {"range": _latest_day, "symbol": _busiest_symbol, "latest": _newest_bars, "all": lambda bars, division: bars}


def compare_layouts(bars: DataFrame, out: str) -> DataFrame:
    """Store ``bars`` under ``out`` in five layouts and time four reads on each.

    Layouts: ``plain`` (undivided, uncompressed), by UTC ``day``, ``week`` or
    ``month``, and ``compact`` (zstd, by symbol, newest first).  Finding the day
    or symbol to read is part of a read's time.  Without a bar all figures are 0.
    """
    spark = bars.sparkSession
    paths = {"plain": f"{out}/plain"}
    bars.write.option("compression", "none").parquet(paths["plain"])
    plain = spark.read.schema(bars.schema).parquet(paths["plain"])
    if plain.isEmpty():
        layouts = ["plain", *DIVISIONS, "compact"]
        return spark.createDataFrame([(name, read, 0, 0, 0, 0.0) for name in layouts for read in READS], SCHEMA)
    for name, start in DIVISIONS.items():
        paths[name] = f"{out}/{name}"
        plain.withColumn(name, start(utc_date("time"))).repartitionByRange(name, "symbol", "time").write.partitionBy(
            name).parquet(paths[name])
    compact_bars(spark, paths["day"], f"{out}/compact")
    paths["compact"] = current_layout_path(spark, f"{out}/compact")

    measured = []
    for name, path in paths.items():
        stored = spark.read.parquet(path)
        size = stored.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
        division = {"plain": None, "compact": "day"}.get(name, name)
        for read, select in READS.items():
            begin = time.perf_counter()
            # The hash makes the read fetch every column of its bars.
            found = select(stored, division).agg(F.count("*"), F.sum("volume"), F.max(F.xxhash64(*bars.columns))).first()
            measured.append((name, read, found[0], int(found[1] or 0), size, time.perf_counter() - begin))
    return spark.createDataFrame(measured, SCHEMA)
