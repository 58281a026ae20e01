"""Calendar attributes of a date column (English names, ISO weeks)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(d: Column) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(d).isin(5, 6)


def calendar_columns(d: Column) -> list[Column]:
    """The calendar dimension's attribute columns for date column ``d``."""
    return [
        d.alias("date_key"),
        F.year(d).cast("int").alias("y"),
        F.month(d).cast("int").alias("m"),
        F.dayofmonth(d).cast("int").alias("d"),
        F.date_format(d, "MMM").alias("month_name"),
        iso_weekday(d).alias("weekday"),
        F.date_format(d, "EEE").alias("weekday_name"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
    ]


def month_key(y: Column, m: Column) -> Column:
    """Text month key ``YYYY-MM``; text order is time order."""
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(m.cast("string"), 2, "0"))
