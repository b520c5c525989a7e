"""A customer table for models, made from raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.text import fold_text
from custlens.session import job_path
from custlens.sources.tables import read_table

# Orders younger than this many days, counted back from the newest order, describe a customer.
RECENT_DAYS = 730
PRODUCT_GROUPS = ["economy", "large", "medium", "promo", "small", "standard"]
_SPENDING = [f"mnt_{group}" for group in [*PRODUCT_GROUPS, "other"]]


def _number(name: str) -> F.Column:
    """The column's value, 0 where it is null or NaN."""
    return F.coalesce(F.nanvl(name, F.lit(0.0)), F.lit(0.0))


def order_spending(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Spending of each order by product group; exact copies of a line count once.

    Copies are combined before the shuffle, and so are the sums, so neither a
    large order nor a popular part gathers its lines in one task.
    """
    used = ["l_orderkey", "l_partkey", "l_extendedprice", "l_discount"]
    spent = _number("l_extendedprice") * (1 - _number("l_discount"))
    groups = parts.select(F.col("p_partkey").alias("l_partkey"), fold_text(F.col("p_type")).alias("group"))
    group = F.when(F.col("group").isin(PRODUCT_GROUPS), F.col("group")).otherwise("other")
    named = lines.distinct().select(*used).join(groups, "l_partkey", "left").withColumn("group", group)
    sums = [F.sum(F.when(F.col("group") == name[4:], spent).otherwise(0.0)).alias(name) for name in _SPENDING]
    return named.groupBy("l_orderkey").agg(*sums)


def customer_table_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, number of recent orders and recent spending per product group of every customer with an order.

    `recency` is the age of the newest order in days, counted from the newest
    of all orders. The table replaces that of the run before.
    """
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("day"))
    orders = orders.where("o_custkey is not null and day is not null")
    newest = F.lit(orders.agg(F.max("day")).first()[0]).cast("date")
    aged = orders.select("o_orderkey", "o_custkey", F.datediff(newest, "day").alias("age"))
    aged = aged.withColumn("recent", F.col("age") < RECENT_DAYS)

    spending = order_spending(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"))
    keys = aged.where("recent").select("o_custkey", F.col("o_orderkey").alias("l_orderkey"))
    spent = keys.join(spending, "l_orderkey").groupBy("o_custkey").agg(*[F.sum(c).alias(c) for c in _SPENDING])
    counts = aged.groupBy("o_custkey").agg(
        F.min("age").cast("int").alias("recency"), F.count_if("recent").alias("n_orders")
    )
    table = counts.join(spent, "o_custkey", "left").select(
        F.col("o_custkey").alias("customer_id"), "recency", "n_orders", *[_number(c).alias(c) for c in _SPENDING]
    )
    path = job_path(spark, tables_dir, "tables", "customers_from_orders")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_GROUP_SQL = "lower(trim(p_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))"
CUSTOMER_TABLE_FROM_ORDERS_SQL = f"""
WITH dated AS (SELECT o_orderkey, o_custkey, o_orderdate::DATE AS day FROM orders
               WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
aged AS (SELECT *, (SELECT max(day) FROM dated) - day AS age FROM dated),
spent AS (
  SELECT l_orderkey,
         CASE WHEN {_GROUP_SQL} IN ({", ".join(f"'{group}'" for group in PRODUCT_GROUPS)}) THEN {_GROUP_SQL}
              ELSE 'other' END AS product_group,
         CASE WHEN l_extendedprice IS NULL OR isnan(l_extendedprice) THEN 0 ELSE l_extendedprice END
         * (1 - CASE WHEN l_discount IS NULL OR isnan(l_discount) THEN 0 ELSE l_discount END) AS amount
  FROM (SELECT DISTINCT * FROM lineitem) LEFT JOIN part ON p_partkey = l_partkey)
SELECT o_custkey AS customer_id, min(age)::INT AS recency,
       count(DISTINCT CASE WHEN age < {RECENT_DAYS} THEN o_orderkey END)::BIGINT AS n_orders,
       {", ".join(f"coalesce(sum(amount) FILTER (WHERE age < {RECENT_DAYS} AND product_group = '{c[4:]}'), 0)::DOUBLE AS {c}" for c in _SPENDING)}
FROM aged LEFT JOIN spent ON l_orderkey = o_orderkey GROUP BY o_custkey
"""
