"""Reports over the order tables: parts ordered together, and revenue with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.sql import sql_query
from recordflow.plans.tables import read_table
from recordflow.storage import stored

# Parts of one order that a task pairs with each other at once.
PARTS_PER_BLOCK = 1000
# Pairs that a task forms and counts, about.
PAIRS_PER_TASK = 1_000_000


def parts_together_sql(min_orders: int = 2) -> str:
    return f"""
WITH o AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT l_partkey, count(*) AS n FROM o GROUP BY 1)
SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(*) AS n_orders,
       any_value(na.n) AS n_orders_a, any_value(nb.n) AS n_orders_b
FROM o a JOIN o b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
JOIN n na ON na.l_partkey = a.l_partkey JOIN n nb ON nb.l_partkey = b.l_partkey
GROUP BY 1, 2 HAVING count(*) >= {min_orders}"""


PARTS_TOGETHER_SQL = parts_together_sql()


def pairs_within(members: DataFrame, group: str, member: str, block: int = PARTS_PER_BLOCK) -> DataFrame:
    """How many groups hold both of two members: ``a``, ``b`` (the greater one) and ``n``.

    ``members`` has each member of a group once. A large group is cut into blocks of about ``block``
    members, and every two blocks meet in a task of their own, so no task pairs a whole group. The number
    of tasks follows the number of pairs, so that more groups do not mean more memory for a task.
    """
    n = F.count(F.lit(1))
    pairs = members.groupBy(group).agg((n * (n - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0]
    tasks = int(pairs or 0) // PAIRS_PER_TASK + 1
    members = members.repartition(tasks, group)
    sizes = members.groupBy(group).agg(F.ceil(n / block).alias("blocks"))
    cut = members.join(sizes, group).select(F.col(group).alias("g"), F.col(member).alias("m"), "blocks")
    cut = cut.withColumn("own", F.pmod(F.xxhash64("m"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = cut.select("g", F.col("own").alias("i"), every.alias("j"), F.col("m").alias("a"))
    right = cut.select("g", every.alias("i"), F.col("own").alias("j"), F.col("m").alias("b"))
    meeting = ["g", "i", "j"]
    pairs = left.repartition(tasks, *meeting).join(right.repartition(tasks, *meeting), meeting).filter("a < b")
    return pairs.select("a", "b").repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def parts_ordered_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of parts that at least ``min_orders`` orders contain together, with the exact number of
    those orders and of all orders of either part.

    Parts in fewer orders than that cannot be in a pair; they leave before any pairs are formed.
    """
    contents = read_table(spark, data_dir, "lineitem").filter("l_partkey IS NOT NULL").select("l_orderkey", "l_partkey").distinct()
    contents = stored(contents, "order_contents")
    often = contents.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    often = stored(often, "frequent_parts")
    contents = stored(contents.join(often, "l_partkey", "left_semi"), "order_contents")
    pairs = pairs_within(contents, "l_orderkey", "l_partkey").filter(F.col("n") >= min_orders)
    return (
        pairs.join(often.toDF("a", "n_orders_a"), "a")
        .join(often.toDF("b", "n_orders_b"), "b")
        .select(F.col("a").alias("part_a"), F.col("b").alias("part_b"), F.col("n").alias("n_orders"), "n_orders_a", "n_orders_b")
    )


REVENUE_SUBTOTALS_SQL = """
WITH o AS (
  SELECT r_name AS region, n_name AS nation, c_mktsegment AS segment, o_totalprice::DECIMAL(28, 4) AS price FROM orders
  LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey)
SELECT 'region,nation,segment' AS level, region, nation, segment, count(*) AS n_orders, sum(price)::DOUBLE AS revenue FROM o GROUP BY ALL
UNION ALL SELECT 'region,nation', region, nation, NULL, count(*), sum(price)::DOUBLE FROM o GROUP BY ALL
UNION ALL SELECT 'region,segment', region, NULL, segment, count(*), sum(price)::DOUBLE FROM o GROUP BY ALL
UNION ALL SELECT 'region', region, NULL, NULL, count(*), sum(price)::DOUBLE FROM o GROUP BY ALL
UNION ALL SELECT 'segment', NULL, NULL, segment, count(*), sum(price)::DOUBLE FROM o GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(price)::DOUBLE FROM o HAVING count(*) > 0"""


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue by region, nation and market segment, with subtotals and the grand total.

    ``level`` names the fields a row is grouped by. Orders without a known customer, nation or region
    count under null, which only ``level`` tells from a subtotal. Prices are added as decimals, so the sums do
    not depend on the order of rows. Orders are summed per customer before
    customers are looked up, and subtotals are made from the finest groups.
    """
    per_customer = read_table(spark, data_dir, "orders").groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("o_totalprice").cast("decimal(28, 4)")).alias("revenue")
    )
    finest = sql_query(
        spark,
        """SELECT r_name AS region, n_name AS nation, c_mktsegment AS segment, sum(n_orders) AS n_orders, sum(revenue) AS revenue
           FROM {per_customer} LEFT JOIN {customer} ON o_custkey = c_custkey
           LEFT JOIN {nation} ON c_nationkey = n_nationkey LEFT JOIN {region} ON n_regionkey = r_regionkey
           GROUP BY r_name, n_name, c_mktsegment""",
        per_customer=per_customer,
        **{name: read_table(spark, data_dir, name) for name in ("customer", "nation", "region")},
    )
    return sql_query(
        spark,
        """SELECT CASE grouping_id() WHEN 0 THEN 'region,nation,segment' WHEN 1 THEN 'region,nation' WHEN 2 THEN 'region,segment'
                    WHEN 3 THEN 'region' WHEN 6 THEN 'segment' ELSE 'total' END AS level,
                  region, nation, segment, sum(n_orders) AS n_orders, CAST(sum(revenue) AS DOUBLE) AS revenue
           FROM {finest}
           GROUP BY region, nation, segment
           GROUPING SETS ((region, nation, segment), (region, nation), (region, segment), (region), (segment), ())
           HAVING sum(n_orders) > 0""",
        finest=finest,
    )
