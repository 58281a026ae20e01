"""Store forecasts: error against the plain forecast, and no look ahead."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesdeck import jobs
from salesdeck.plans import forecast
from salesdeck.sources.tables import read_star


@pytest.mark.parametrize("first_day", [dt.date(2026, 12, 4), dt.date(2026, 6, 1), dt.date(2025, 9, 10)])
def test_error_is_below_that_of_the_weekday_mean(spark, sf01, sf001, first_day):
    for folder in (sf01, sf001):
        star = read_star(spark, folder)
        row = forecast.forecast_errors(star.fact_sales, star.dim_store, first_day).first()
        assert row["forecast_error"] <= row["plain_error"]


def test_every_store_and_day_without_looking_ahead(spark, sf001):
    star, first_day = read_star(spark, sf001), dt.date(2026, 12, 4)
    rows = {(r.store_id, r.date_key): r.forecast_net_sales for r in jobs.forecast_store_sales(spark, sf001).collect()}
    assert len(rows) == 28 * star.dim_store.count() and None not in rows.values()
    assert {d for _, d in rows} == {first_day + dt.timedelta(i) for i in range(28)}
    past = star.fact_sales.where(F.col("date_key") < F.lit(first_day))
    again = forecast.forecasts(past, star.dim_store, first_day).collect()
    assert all(rows[r.store_id, r.date_key] == pytest.approx(r.forecast_net_sales) for r in again)
