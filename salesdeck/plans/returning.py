"""How likely each customer buys again within four weeks.

A customer's history is one number with a bit per four weeks: set where they bought
something.  Customers with alike histories are compared with what such customers did
in earlier four weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 28
PERIODS = 12  # of the history that count one by one
LESSONS = 3  # earlier periods that are learned from
OWN_WEIGHT = 20.0  # customers like this one, as many as which their wider group counts


def purchase_periods(fact: DataFrame, dim_customer: DataFrame, first_day: dt.date) -> DataFrame:
    """(customer_id, periods) of known customers; bit 0 is the last period before
    ``first_day``.  Sales from then on are not read, and very old ones share a bit."""
    ago = F.least(F.expr(f"datediff(DATE'{first_day - dt.timedelta(1)}', date_key) div {PERIOD_DAYS}"), F.lit(62)).cast("int")
    past = fact.where(F.col("date_key") < F.lit(first_day)).groupBy("customer_id", ago.alias("ago")).agg(F.lit(1))
    bits = past.groupBy("customer_id").agg(F.bit_or(F.expr("shiftleft(1L, ago)")).alias("periods"))
    return bits.join(dim_customer.select("customer_id").distinct(), "customer_id", "left_semi")


def _likeness(history: str) -> dict:
    """How often a customer bought in ``PERIODS`` periods, and how long ago last."""
    return {"often": F.expr(f"bit_count({history} & {(1 << PERIODS) - 1})"),
            "ago": F.least(F.expr(f"bit_count(({history} & -{history}) - 1)"), F.lit(PERIODS))}


def return_chances(periods: DataFrame, ago: int = 0) -> DataFrame:
    """(customer_id, probability, plain) for the period that began ``ago`` periods
    before the first day, from what was known then.  plain is the share of the
    customer's own last ``PERIODS`` periods with a purchase."""
    lessons = periods.select("periods", F.explode(F.array(*[F.lit(ago + i) for i in range(1, LESSONS + 1)])).alias("back")).select(
        F.expr("shiftright(periods, back)").alias("history"), F.expr("shiftright(periods, back - 1) & 1").alias("came")).where("history <> 0")
    alike = lessons.withColumns(_likeness("history")).groupBy("often", "ago").agg(
        F.count(F.lit(1)).alias("n"), F.sum("came").alias("came"))
    wider = alike.groupBy("often").agg((F.sum("came") / F.sum("n")).alias("usual"))
    chances = alike.join(wider, "often").select("often", "ago", ((F.col("came") + OWN_WEIGHT * F.col("usual")) / (F.col("n") + OWN_WEIGHT)).alias("own"))
    asked = periods.select("customer_id", F.expr(f"shiftright(periods, {ago})").alias("history")).where("history <> 0").withColumns(_likeness("history"))
    plain = F.col("often") / PERIODS
    return asked.join(chances, ["often", "ago"], "left").join(wider, "often", "left").select(
        "customer_id", F.coalesce("own", "usual", plain).alias("probability"), plain.alias("plain"))


def return_errors(periods: DataFrame) -> DataFrame:
    """One row: the mean squared error of both estimates for the last period before
    the first day."""
    came = periods.select("customer_id", F.expr("periods & 1").alias("came"))
    off = lambda c: F.avg(F.pow(F.col(c) - F.col("came"), 2))
    return return_chances(periods, 1).join(came, "customer_id").agg(off("probability").alias("error"), off("plain").alias("plain_error"))
