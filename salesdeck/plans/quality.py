"""Checks of the declared constraints: NOT NULL, enumerations, unique keys,
foreign keys, text lengths, the hour range and amount consistency.

Counts are global aggregates (one pass per table and check); per-value lists
aggregate on the checked value with a map-side partial stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.functions.text import collation_key
from salesdeck.operators.dedupe import without_copies
from salesdeck.sources.tables import FACT_SALES, GENDERS, NULLABLE_COLUMNS, PAYMENT_METHODS, TEXT_LIMITS

# Keyed tables, their declared unique keys, and foreign keys of the fact.
UNIQUE_KEYS = [
    ("fact_sales", "sales_id"),
    ("dim_date", "date_key"),
    ("dim_product", "product_id"),
    ("dim_store", "store_id"),
    ("dim_customer", "customer_id"),
    ("users", "id"),
    ("users", "email"),
]
FOREIGN_KEYS = [
    ("date_key", "dim_date"),
    ("product_id", "dim_product"),
    ("store_id", "dim_store"),
    ("customer_id", "dim_customer"),
]
DOMAINS = [("dim_customer", "gender", GENDERS), ("fact_sales", "payment_method", PAYMENT_METHODS)]
# Keys compared with the warehouse collation instead of exactly.
COLLATED_KEYS = {("users", "email")}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows as stored and how many are null."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                          for c in df.columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                   F.inline(cells)))
    required = F.lit(True)
    for t, c in NULLABLE_COLUMNS:
        required = F.when((F.col("table_name") == t) & (F.col("column_name") == c),
                          F.lit(False)).otherwise(required)
    return _union(parts).select("table_name", "column_name", "rows", "null_count",
                                required.alias("required"))


def _out_of_domain(col: Column, domain: list[str]) -> Column:
    return col.isNull() | ~col.isin(*domain)


def domain_violations(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each stored value outside its enumeration (exact spelling; null is a value)."""
    tables = {"fact_sales": fact, "dim_customer": dim_customer}
    parts = []
    for table, column, domain in DOMAINS:
        col = F.col(column)
        parts.append(tables[table].where(_out_of_domain(col, domain))
                     .groupBy(col.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "value", "rows"))
    return _union(parts)


def _key_text(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "date":
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Columns that identify a full row: two independent hashes (96 bits) and
    a mask of null positions (hash functions skip nulls, so the mask keeps
    rows that differ only by where a null sits apart)."""
    cols = [F.col(c) for c in df.columns]
    mask = sum((F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)),
               F.lit(0)).cast("bigint")
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"), mask.alias("_nulls")]


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values found in more than one row, with how many rows and how many
    different full rows carry them.

    Different rows are told apart by a row fingerprint instead of all their
    columns, so the shuffle carries about 30 bytes per row whatever the width
    of the table."""
    parts = []
    for table, key in UNIQUE_KEYS:
        df = tables[table]
        # multiplicity of each different full row (map-side combined)
        full = df.groupBy(F.col(key), *row_fingerprint(df)).agg(F.count(F.lit(1)).alias("_n"))
        if (table, key) in COLLATED_KEYS:
            group, shown = collation_key(F.col(key)), F.min(F.col(key))
        else:
            group, shown = F.col(key), F.first(_key_text(df, key))
        per_key = (full.groupBy(group.alias("_k"))
                   .agg(shown.alias("key_value"),
                        F.sum("_n").cast("bigint").alias("occurrences"),
                        F.count(F.lit(1)).alias("distinct_rows"))
                   .where(F.col("occurrences") > 1))
        parts.append(per_key.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                                    "key_value", "occurrences", "distinct_rows"))
    return _union(parts)


def orphan_references(fact: DataFrame, dims: dict[str, DataFrame],
                      copies_removed: bool = False) -> DataFrame:
    """Per foreign key: sales (each sales_id once) whose value is null or names
    no dimension row, and the number of distinct missing values.

    One pass over the sales counts every value of every foreign key (summed
    before the shuffle); only those counts meet the dimensions."""
    sales = fact if copies_removed else without_copies(fact, "sales_id", *[fk for fk, _ in FOREIGN_KEYS])
    cells = F.array(*[F.struct(F.lit(fk).alias("fk"), F.col(fk).cast("string").alias("value"))
                      for fk, _ in FOREIGN_KEYS])
    per_value = sales.select(F.inline(cells)).groupBy("fk", "value").agg(F.count(F.lit(1)).alias("_n"))
    known = _union([dims[dim].select(F.lit(fk).alias("fk"), F.col(fk).cast("string").alias("value"))
                    for fk, dim in FOREIGN_KEYS])
    missing = per_value.join(known, ["fk", "value"], "left_anti")
    every = fact.sparkSession.createDataFrame([(fk,) for fk, _ in FOREIGN_KEYS], "fk string")
    return every.join(missing, "fk", "left").groupBy("fk").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count("value").alias("orphan_keys"))


def text_length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared text column: values longer than the declared length in
    code points (rows as stored; null never violates)."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in TEXT_LIMITS):
        limits = [(c, n) for t, c, n in TEXT_LIMITS if t == table]
        counts = tables[table].agg(*[F.count_if(F.char_length(F.col(c)) > n).alias(c)
                                     for c, n in limits])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_chars"),
                                   F.col(c).alias("over_limit")) for c, n in limits])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(cells)))
    return _union(parts)


def hour_range_violations(fact: DataFrame) -> DataFrame:
    """Sales (each sales_id once) whose stored hour is outside 0..23."""
    bad = fact.where((F.col("hour_of_day") < 0) | (F.col("hour_of_day") > 23))
    return without_copies(bad, "sales_id", "hour_of_day")


def _expected_net() -> Column:
    return (F.col("gross_amount") - F.coalesce(F.col("discount_amount"),
                                               F.lit(0).cast("decimal(12,2)"))).cast("decimal(13,2)")


def amount_consistency(fact: DataFrame) -> DataFrame:
    """Sales whose net amount is null or differs from gross - discount (a null
    discount counting as 0.00); exact decimal comparison."""
    sales = without_copies(fact, "sales_id", "gross_amount", "discount_amount", "net_amount")
    return (sales.withColumn("expected_net", _expected_net())
            .where(F.col("net_amount").isNull() | (F.col("net_amount") != F.col("expected_net"))))


def max_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Largest id of each keyed table: the base for new surrogate keys."""
    keyed = [("fact_sales", "sales_id"), ("dim_product", "product_id"), ("dim_store", "store_id"),
             ("dim_customer", "customer_id"), ("users", "id")]
    return _union([tables[t].agg(F.lit(t).alias("table_name"), F.max(k).cast("bigint").alias("max_id"))
                   for t, k in keyed])


def _check_rows(df: DataFrame, checks: list[tuple[str, str, str, Column]]) -> DataFrame:
    """One aggregate over ``df`` giving one row per (check, table, column, count)."""
    counts = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(f"_c{i}")
                      for i, (_, _, _, c) in enumerate(checks)])
    cells = F.array(*[F.struct(F.lit(k).alias("check_name"), F.lit(t).alias("table_name"),
                               F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("violations"))
                      for i, (k, t, col, _) in enumerate(checks)])
    return counts.select(F.inline(cells))


def _table_checks(table: str, df: DataFrame) -> list[tuple[str, str, str, Column]]:
    """Row-level checks of one table: NOT NULL, enumerations, text lengths."""
    checks = [("not_null", table, c, F.count_if(F.col(c).isNull()))
              for c in df.columns if (table, c) not in NULLABLE_COLUMNS]
    checks += [("domain", t, c, F.count_if(_out_of_domain(F.col(c), dom)))
               for t, c, dom in DOMAINS if t == table]
    checks += [("length", t, c, F.count_if(F.char_length(F.col(c)) > n))
               for t, c, n in TEXT_LIMITS if t == table]
    return checks


def _duplicated_key_count(table: str, df: DataFrame, key: str) -> DataFrame:
    group = collation_key(F.col(key)) if (table, key) in COLLATED_KEYS else F.col(key)
    per_key = df.groupBy(group.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return _check_rows(per_key, [("unique", table, key, F.count_if(F.col("_n") > 1))])


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared-constraint check with its violation count, zero included.

    Each table is read once for its row-level checks (one aggregate computes
    all of them); the per-sale checks share one copy removal of the fact;
    each unique key is one aggregation on that key."""
    fact = tables["fact_sales"]
    parts = [_check_rows(df, _table_checks(name, df)) for name, df in tables.items()]
    parts += [_duplicated_key_count(t, tables[t], k) for t, k in UNIQUE_KEYS]
    sales = without_copies(fact, "sales_id", *[fk for fk, _ in FOREIGN_KEYS], "hour_of_day",
                           "gross_amount", "discount_amount", "net_amount")
    parts.append(orphan_references(sales, tables, copies_removed=True).select(
        F.lit("foreign_key").alias("check_name"), F.lit("fact_sales").alias("table_name"),
        F.col("fk").alias("column_name"), F.col("orphan_rows").alias("violations")))
    hour = F.col("hour_of_day")
    parts.append(_check_rows(sales, [
        ("hour_range", "fact_sales", "hour_of_day", F.count_if((hour < 0) | (hour > 23))),
        ("net_amount", "fact_sales", "net_amount",
         F.count_if(F.col("net_amount").isNull() | (F.col("net_amount") != _expected_net()))),
    ]))
    return _union(parts)


# ---------------------------------------------------------------- running counts
# The checks of the sales fact per sale, for counts kept while sales arrive.

#: Checks that count rows as stored; the others count each sale once.
PER_ROW_CHECKS = ["not_null", "domain"]


def _sale_checks() -> list[tuple[str, str, Column]]:
    hour, net = F.col("hour_of_day"), F.col("net_amount")
    return [*(("not_null", f.name, F.col(f.name).isNull()) for f in FACT_SALES.fields),
            *(("domain", c, _out_of_domain(F.col(c), domain)) for t, c, domain in DOMAINS if t == "fact_sales"),
            ("hour_range", "hour_of_day", (hour < 0) | (hour > 23)),
            ("net_amount", "net_amount", net.isNull() | (net != _expected_net()))]


def _broken(checks: list[tuple[str, str, Column]]) -> Column:
    flagged = F.array(*[F.when(bad, F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name")))
                        for check, column, bad in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def sales_by_breach(fact: DataFrame) -> DataFrame:
    """Each sale with its foreign keys, the checks it breaks by itself, and how
    many copies of it there are."""
    return fact.groupBy("sales_id", *[fk for fk, _ in FOREIGN_KEYS], _broken(_sale_checks()).alias("broken")).agg(
        F.count(F.lit(1)).alias("copies"))


def with_reference_breaches(sales: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """The sales of ``sales_by_breach`` that break any check, those of repeated
    and unknown keys included; ``keys`` holds the known values of each foreign key."""
    checks = [("unique", "sales_id", F.col("copies") > 1)]
    for fk, known in keys.items():
        sales = sales.join(known.select(fk, F.lit(True).alias(f"_{fk}")), fk, "left")
        checks.append(("foreign_key", fk, F.col(f"_{fk}").isNull()))
    return sales.select("sales_id", "copies", F.concat("broken", _broken(checks)).alias("broken")).where(
        F.size("broken") > 0)


def breach_counts(breaches: DataFrame) -> DataFrame:
    """Violations per check of the sales fact, zero included.  ``breaches`` may
    hold a sale several times; the entry with the most copies counts."""
    newest = breaches.groupBy("sales_id").agg(F.max(F.struct("copies", "broken")).alias("_sale"))
    counts = newest.select("_sale.copies", F.inline("_sale.broken")).groupBy("check_name", "column_name").agg(
        F.sum(F.when(F.col("check_name").isin(PER_ROW_CHECKS), F.col("copies")).otherwise(1)).alias("_n"))
    names = [(check, column) for check, column, _ in _sale_checks()] + [("unique", "sales_id")]
    every = breaches.sparkSession.createDataFrame(
        names + [("foreign_key", fk) for fk, _ in FOREIGN_KEYS], "check_name string, column_name string")
    return every.join(counts, ["check_name", "column_name"], "left").select(
        "check_name", F.lit("fact_sales").alias("table_name"), "column_name",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("violations"))


# ---------------------------------------------------------------- equivalent SQL
# The checks stated in ANSI SQL over the raw tables (used by the tests with
# DuckDB).  The per-column statements are spelled out from the declared
# schemas and limits.

def _null_counts_sql() -> str:
    from salesdeck.sources.tables import SCHEMAS

    parts = []
    for table in ["fact_sales", "dim_date", "dim_product", "dim_store", "dim_customer", "users"]:
        for field in SCHEMAS[table].fields:
            required = "FALSE" if (table, field.name) in NULLABLE_COLUMNS else "TRUE"
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) - COUNT({field.name}) AS null_count, {required} AS required FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()

DOMAIN_VIOLATIONS_SQL = """
SELECT 'dim_customer' AS table_name, 'gender' AS column_name, gender AS value, COUNT(*) AS rows
FROM dim_customer WHERE gender IS NULL OR gender NOT IN ('M', 'F') GROUP BY gender
UNION ALL
SELECT 'fact_sales', 'payment_method', payment_method, COUNT(*)
FROM fact_sales
WHERE payment_method IS NULL
   OR payment_method NOT IN ('Cash', 'Credit Card', 'Mobile Pay', 'QR PromptPay')
GROUP BY payment_method
"""

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fk}' AS fk, COUNT(*) AS orphan_rows, COUNT(DISTINCT s.{fk}) AS orphan_keys
FROM (SELECT DISTINCT sales_id, {fk} FROM fact_sales) s
WHERE s.{fk} IS NULL OR NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{fk} = s.{fk})"""
    for fk, dim in FOREIGN_KEYS)

TEXT_LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS max_chars,
       COUNT(*) FILTER (WHERE length({c}) > {n}) AS over_limit FROM {t}"""
    for t, c, n in TEXT_LIMITS)

HOUR_RANGE_VIOLATIONS_SQL = """
SELECT DISTINCT sales_id, hour_of_day FROM fact_sales WHERE hour_of_day < 0 OR hour_of_day > 23
"""

AMOUNT_CONSISTENCY_SQL = """
SELECT sales_id, gross_amount, discount_amount, net_amount,
       CAST(gross_amount - COALESCE(discount_amount, 0) AS DECIMAL(13,2)) AS expected_net
FROM (SELECT DISTINCT sales_id, gross_amount, discount_amount, net_amount FROM fact_sales) s
WHERE net_amount IS NULL OR net_amount <> gross_amount - COALESCE(discount_amount, 0)
"""

MAX_KEYS_SQL = """
SELECT 'fact_sales' AS table_name, MAX(sales_id) AS max_id FROM fact_sales
UNION ALL SELECT 'dim_product', MAX(product_id) FROM dim_product
UNION ALL SELECT 'dim_store', MAX(store_id) FROM dim_store
UNION ALL SELECT 'dim_customer', MAX(customer_id) FROM dim_customer
UNION ALL SELECT 'users', MAX(id) FROM users
"""
