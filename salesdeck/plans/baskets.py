"""Products that customers buy together.

A basket is what one customer bought in one store on one day.  Each basket is reduced
to its distinct product names, and baskets are counted per pair before anything else
is joined, so the joins see one row per pair of products, however many sales there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.text import collation_key
from salesdeck.sources.sinks import shared_folder


def product_labels(products: DataFrame) -> DataFrame:
    """(product_id, label): the smallest spelling of each product's name.  Names that
    differ in case or accents only are one product."""
    keyed = products.select("product_id", "product_name", collation_key(F.col("product_name")).alias("_ck"))
    return keyed.join(keyed.groupBy("_ck").agg(F.min("product_name").alias("label")), "_ck").select("product_id", "label")


def products_bought_together(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per pair of products that share a basket, with the baskets that hold
    both and each, and the lift: how much more often they meet than by chance."""
    basket = ["customer_id", "store_id", "date_key"]
    bought = fact.where("quantity > 0").select(*basket, "product_id").distinct()
    sold = dim_product.join(bought.select("product_id").distinct(), "product_id")
    baskets = bought.join(product_labels(sold), "product_id").groupBy(*basket).agg(F.array_sort(F.collect_set("label")).alias("names"))
    # each name with itself and all later ones; the pair of nulls counts the baskets
    pairs = F.expr("""concat(array(struct(cast(null as string) as a, cast(null as string) as b)), flatten(
        transform(names, (a, i) -> transform(slice(names, i + 1, size(names)), b -> struct(a, b)))))""")
    shared_folder(fact.sparkSession)
    counts = baskets.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).checkpoint()
    alone = counts.where("a = b")
    total = (counts.where("a is null").first() or {"baskets": 0})["baskets"]
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return (counts.where("a < b").withColumnsRenamed({"a": "product_a", "b": "product_b"})
            .join(alone.select(F.col("a").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
            .join(alone.select(F.col("a").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * F.lit(total) / chance).alias("lift")))
