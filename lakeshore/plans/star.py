"""Star-schema revenue report read through a year-partitioned copy of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import work_dir
from lakeshore.sources.partitioned import read_partitioned, write_partitioned
from lakeshore.sources.tables import read_table

REPORT_YEARS = (1996, 1997)


def write_orders_by_year(orders: DataFrame, path: str) -> None:
    """Processed zone copy of orders, one ``order_year=YYYY`` directory per year."""
    write_partitioned(orders.withColumn("order_year", F.year("o_orderdate")), path, ["order_year"])


def region_revenue(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                   region: DataFrame) -> DataFrame:
    """Orders and revenue per region and order year.

    ``nation`` and ``region`` are fixed reference tables of 25 and 5 rows, so they
    are broadcast; customers join orders with a shuffle on the customer key.  Each
    total price is rounded half-up to cents before summing, exactly, as decimals.
    """
    geo = (F.broadcast(nation.select("n_nationkey", "n_regionkey"))
           .join(F.broadcast(region.select("r_regionkey", "r_name")),
                 F.col("n_regionkey") == F.col("r_regionkey")))
    cust = customer.select("c_custkey", "c_nationkey")
    return (orders.select("o_custkey", "o_totalprice", "order_year")
            .join(cust, F.col("o_custkey") == F.col("c_custkey"))
            .join(F.broadcast(geo), F.col("c_nationkey") == F.col("n_nationkey"))
            .groupBy("r_name", F.col("order_year").cast("int").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum(F.col("o_totalprice").cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue")))


def region_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders partitioned by year, read back 1996-1997 by pruning, then report."""
    path = work_dir(spark, "orders_by_year")
    source = read_table(spark, data_dir, "orders")
    write_orders_by_year(source, path)
    schema = T.StructType([*source.schema.fields, T.StructField("order_year", T.IntegerType())])
    orders = read_partitioned(spark, path, F.col("order_year").isin(*REPORT_YEARS), schema=schema)
    return region_revenue(orders,
                          read_table(spark, data_dir, "customer"),
                          read_table(spark, data_dir, "nation"),
                          read_table(spark, data_dir, "region"))


# Independent DuckDB statement of the same result, used by the tests as an oracle.
REGION_REVENUE_BY_YEAR_SQL = """
SELECT r_name, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE year(o_orderdate) IN (1996, 1997)
GROUP BY ALL
"""
