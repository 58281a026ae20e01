"""A sales table stored by month.

The table is a folder of numbered versions with a folder for each month in
them.  A load writes a version with every month, a reload one with a single
month.  Readers take each month from its newest finished version: they see the
old month or the new one, never a mixture, and all other files stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesdeck.sources.sinks import finished_folders


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Number of each version, and whether it is a finished one of all months."""
    return sorted((int(name[8:]), finished) for name, finished in finished_folders(spark, path).items()
                  if name.startswith("version="))


def month_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each month (yyyy-MM) of the table now."""
    newest: dict[str, str] = {}
    for version, whole in _versions(spark, path):
        folder = f"{path}/version={version}"
        if whole:
            newest = {}
        newest |= {name[3:]: f"{folder}/{name}" for name, finished in finished_folders(spark, folder).items()
                   if name.startswith("ym=") and (whole or finished)}
    return newest


def _next_version(spark: SparkSession, path: str) -> str:
    return f"{path}/version={max((n for n, _ in _versions(spark, path)), default=0) + 1}"


def _in_date_order(sales: DataFrame) -> DataFrame:
    """Spread over tasks by date, then by sale: neither a month nor a day has to
    fit in one task, and each file covers few days."""
    return sales.repartitionByRange("date_key", "sales_id")


def write_months(sales: DataFrame, path: str) -> None:
    """Write ``sales`` as the whole table, in place of all its months."""
    (_in_date_order(sales).withColumn("ym", F.date_format("date_key", "yyyy-MM"))
     .sortWithinPartitions("ym", "date_key").write.partitionBy("ym").parquet(_next_version(sales.sparkSession, path)))


def write_month(sales: DataFrame, path: str, month: dt.date) -> None:
    """Write ``sales`` in place of one month of the table."""
    (_in_date_order(sales).sortWithinPartitions("date_key")
     .write.parquet(f"{_next_version(sales.sparkSession, path)}/ym={month:%Y-%m}"))


def read_months(spark: SparkSession, path: str, schema: StructType, first: dt.date | None = None,
                last: dt.date | None = None) -> DataFrame:
    """The sales dated ``first`` to ``last`` (all without them); only the months
    between are opened."""
    low, high = first or dt.date.min, last or dt.date.max
    folders = [folder for month, folder in month_folders(spark, path).items()
               if low.isoformat()[:7] <= month <= high.isoformat()[:7]]
    sales = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    if first:
        sales = sales.where(F.col("date_key") >= F.lit(first))
    return sales.where(F.col("date_key") <= F.lit(last)) if last else sales
