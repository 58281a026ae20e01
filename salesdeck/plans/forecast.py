"""Daily sales forecasts per store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.operators.dedupe import without_copies

HISTORY_DAYS = 56  # eight whole weeks, so every weekday weighs the same


def _daily(fact: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Net sales per store and day with sales, from ``start`` on for ``days`` days."""
    span = fact.where(F.col("date_key").between(F.lit(start), F.lit(start + dt.timedelta(days - 1))))
    return without_copies(span, "sales_id", "store_id", "date_key", "net_amount").groupBy("store_id", "date_key").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("double").alias("net_sales"))


def forecasts(fact: DataFrame, dim_store: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """Forecast and plain forecast for every store and day from ``first_day`` on.

    The forecast is the store's mean day of the last eight weeks times the
    weekday's share of the mean over all stores: a single store's weekday has
    only eight days to learn from.  The plain forecast is their mean.  Stores
    without sales get 0."""
    past = _daily(fact, first_day - dt.timedelta(HISTORY_DAYS), HISTORY_DAYS)
    by_weekday = past.groupBy("store_id", F.weekday("date_key").alias("weekday")).agg(F.sum("net_sales").alias("_own"))
    stores = by_weekday.groupBy("store_id").agg((F.sum("_own") / HISTORY_DAYS).alias("_mean"))
    weekdays = by_weekday.groupBy("weekday").agg(F.sum("_own").alias("_all"))
    total = weekdays.agg(F.sum("_all").alias("_total"))
    shares = weekdays.crossJoin(total).select(  # seven rows by one
        "weekday", F.when(F.col("_total") != 0, 7 * F.col("_all") / F.col("_total")).alias("_share"))
    ahead = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1))))
    grid = dim_store.select("store_id", ahead.alias("date_key")).withColumn("weekday", F.weekday("date_key"))
    known = grid.join(stores, "store_id", "left").join(shares, "weekday", "left").join(
        by_weekday, ["store_id", "weekday"], "left")
    none = F.lit(0.0)
    return known.select("store_id", "date_key",
                        F.coalesce(F.col("_mean") * F.col("_share"), none).alias("forecast_net_sales"),
                        F.coalesce(F.col("_own") / (HISTORY_DAYS // 7), none).alias("plain_net_sales"))


def forecast_errors(fact: DataFrame, dim_store: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """One row: the mean squared error of both forecasts over days that have passed."""
    actual = _daily(fact, first_day, days)
    off = lambda c: F.avg(F.pow(F.col(c) - F.coalesce("net_sales", F.lit(0.0)), 2))
    return forecasts(fact, dim_store, first_day, days).join(actual, ["store_id", "date_key"], "left").agg(
        off("forecast_net_sales").alias("forecast_error"), off("plain_net_sales").alias("plain_error"))
