"""Reproducible samples, estimates from samples and sketch-based top lists.

Samples use the keyed draw of the sale id, so copies of a sale are kept or
dropped together: the sample filter runs in the scan stage before any
shuffle, and only the sampled rows are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.draws import keyed_draw
from salesdeck.operators.collation import regroup_by_collation
from salesdeck.operators.dedupe import without_copies
from salesdeck.plans import metrics
from salesdeck.plans.metrics import day_part

SAMPLE_COLUMNS = ["sales_id", "date_key", "product_id", "store_id", "customer_id", "quantity",
                  "net_amount", "payment_method", "hour_of_day"]

# Keep rate of each hour band in the stratified sample.
DAY_PART_RATES = {"morning": 0.25, "noon": 0.45, "afternoon": 0.30, "evening": 0.25, "rest": 0.05}


def keyed_sample(fact: DataFrame, p: float = 0.01) -> DataFrame:
    """Every distinct sales_id with draw(sales_id) < p, its columns and draw."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    drawn = fact.select(*SAMPLE_COLUMNS).where(keyed_draw("sales_id") < F.lit(p))
    return drawn.distinct().withColumn("draw", keyed_draw("sales_id"))


def stratified_sample_by_day_part(fact: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Sales kept with the keep rate of their hour band."""
    rates = rates or DAY_PART_RATES
    band = day_part(F.col("hour_of_day"))
    rate = F.create_map(*[x for k, v in rates.items() for x in (F.lit(k), F.lit(float(v)))])[band]
    kept = fact.where(keyed_draw("sales_id") < rate)
    return without_copies(kept, "sales_id", "hour_of_day").withColumn("day_part", band)


def size_weighted_rates(fact: DataFrame, p: float) -> tuple[float, float]:
    """Calibrate size-proportional inclusion from a keyed pilot of p/10.

    Returns ``(scale, floor)`` for ``pi = min(1, floor * max(1, |net| / scale))``
    with ``scale`` the pilot's median |net_amount| and ``floor`` chosen so the
    expected inclusion rate is about ``p``.  One pass over the pilot gives 199
    quantiles of |net_amount|; the median and the mean weight come from them
    (the calibration only sets the sample size, the estimate stays unbiased)."""
    a = F.abs(F.col("net_amount").cast("double"))
    pilot = fact.where(keyed_draw("sales_id") < F.lit(p / 10)).where(F.col("net_amount").isNotNull())
    levels = [i / 200 for i in range(1, 200)]
    quantiles = pilot.agg(F.percentile_approx(a, levels, 10000).alias("q")).first()["q"]
    if not quantiles or not quantiles[99]:
        return 1.0, p
    median = float(quantiles[99])
    mean_weight = sum(max(1.0, q / median) for q in quantiles) / len(quantiles)
    return median, min(1.0, p / mean_weight)


def sampled_category_estimate(fact: DataFrame, dim_product: DataFrame, p: float = 0.01) -> DataFrame:
    """Net sales per category estimated from a keyed sample of about ``p`` of
    the sales.

    A sale is kept when its keyed draw is below its inclusion probability
    ``pi``, which grows with the sale's amount above a floor (large sales are
    kept more often, which cuts the variance that a few very large sales
    cause).  Each kept sale counts ``net_amount / pi``: scaled up by the
    inverse of its own sampling rate (Horvitz-Thompson), so the estimate is
    unbiased.  Copies share the draw and the amount, so they are kept or
    dropped together and removed after the filter."""
    scale, floor = size_weighted_rates(fact, p)
    a = F.abs(F.col("net_amount").cast("double"))
    pi = F.least(F.lit(1.0), F.lit(floor) * F.greatest(F.lit(1.0), a / F.lit(scale)))
    kept = (fact.select("sales_id", "product_id", "net_amount")
            .where(keyed_draw("sales_id") < F.coalesce(pi, F.lit(floor))).distinct())
    weighted = kept.select("product_id", (F.col("net_amount").cast("double") / pi).alias("w"))
    by_product = weighted.groupBy("product_id").agg(F.sum("w").alias("est"))
    prod = dim_product.select("product_id", "category")
    pre = by_product.join(prod, "product_id").groupBy("category").agg(F.sum("est").alias("est"))
    grouped = regroup_by_collation(pre, ["category"], ["est"])
    return grouped.select("category", F.col("est").alias("est_net_sales"))


def approx_hourly_share(fact: DataFrame, p: float = 0.05) -> DataFrame:
    """Share of net sales per stored hour, estimated from a keyed p-sample
    (ratio of sampled sums, so the shares add to 100)."""
    sample = keyed_sample(fact, p)
    by_hour = sample.groupBy("hour_of_day").agg(F.sum("net_amount").cast("double").alias("_net"))
    total = by_hour.agg(F.sum("_net").alias("_total"))
    return by_hour.crossJoin(F.broadcast(total)).select(
        "hour_of_day",
        F.when(F.col("_total") != 0, F.lit(100.0) * F.col("_net") / F.col("_total")).alias("est_pct"))


def approx_top_products(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` product names by net sales, for fact tables of any length.

    Sales are summed per product before the shuffle, so a task holds one row
    per product, however many sales there are; no estimate is needed."""
    return metrics.top_products(fact, dim_product, n).select(
        "product_name", F.col("net_sales").cast("double").alias("est_net_sales"))


def recompute_sales_amounts(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Stored amounts next to gross = round(unit_price * quantity, 2) and
    net = round(unit_price * quantity - discount, 2) (half away from zero,
    null discount as 0.00) for sales of catalogued products."""
    sales = without_copies(fact, "sales_id", "product_id", "quantity", "gross_amount",
                           "discount_amount", "net_amount")
    prod = dim_product.select("product_id", "unit_price")
    extended = F.col("unit_price") * F.col("quantity")
    discount = F.coalesce(F.col("discount_amount"), F.lit(0).cast("decimal(12,2)"))
    return sales.join(prod, "product_id").select(
        "sales_id", "gross_amount", "net_amount",
        F.round(extended, 2).cast("decimal(12,2)").alias("recomputed_gross"),
        F.round(extended - discount, 2).cast("decimal(12,2)").alias("recomputed_net"))


# ---------------------------------------------------------------- equivalent SQL
# The keyed draw in DuckDB: the first 8 hex digits of md5 read as an integer.

KEYED_SAMPLE_SQL = """
SELECT DISTINCT sales_id, date_key, product_id, store_id, customer_id, quantity, net_amount,
       payment_method, hour_of_day,
       CAST(CAST(('0x' || substr(md5(CAST(sales_id AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE)
         / 4294967296.0 AS draw
FROM fact_sales
WHERE CAST(('0x' || substr(md5(CAST(sales_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.01
"""

STRATIFIED_SAMPLE_BY_DAY_PART_SQL = """
SELECT DISTINCT sales_id, hour_of_day, day_part FROM (
  SELECT sales_id, hour_of_day,
         CASE WHEN hour_of_day BETWEEN 7 AND 10 THEN 'morning'
              WHEN hour_of_day BETWEEN 11 AND 13 THEN 'noon'
              WHEN hour_of_day BETWEEN 14 AND 17 THEN 'afternoon'
              WHEN hour_of_day BETWEEN 18 AND 21 THEN 'evening'
              ELSE 'rest' END AS day_part,
         CAST(('0x' || substr(md5(CAST(sales_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS draw
  FROM fact_sales) s
WHERE draw < CASE day_part WHEN 'morning' THEN 0.25 WHEN 'noon' THEN 0.45
                           WHEN 'afternoon' THEN 0.30 WHEN 'evening' THEN 0.25 ELSE 0.05 END
"""

RECOMPUTE_SALES_AMOUNTS_SQL = """
SELECT s.sales_id, s.gross_amount, s.net_amount,
       CAST(ROUND(p.unit_price * s.quantity, 2) AS DECIMAL(12,2)) AS recomputed_gross,
       CAST(ROUND(p.unit_price * s.quantity - COALESCE(s.discount_amount, 0), 2) AS DECIMAL(12,2))
         AS recomputed_net
FROM (SELECT DISTINCT sales_id, product_id, quantity, gross_amount, discount_amount, net_amount
      FROM fact_sales) s
JOIN dim_product p ON p.product_id = s.product_id
"""
