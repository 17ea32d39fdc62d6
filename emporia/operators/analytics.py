"""Slices of the sales and event facts by calendar, customer, product and channel.

All are grouped aggregates over a fact joined to one dimension. The calendar is
broadcast (its size is fixed by construction); other dimension joins are left to
adaptive execution. Distinct counts are exact; when several appear in one
aggregate Spark expands the rows once per distinct column, which keeps memory per
group bounded by the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.calendar import age_group


def _sales_measures():
    return [F.sum("amount").cast("double").alias("revenue"), F.count_distinct("order_id").alias("orders")]


def sales_by_weekday(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = F.broadcast(dim_date.select("date_sk", "day_of_week", "day_name", "is_weekend"))
    return (fact_sales.join(cal, "date_sk").groupBy("day_of_week", "day_name", "is_weekend")
            .agg(*_sales_measures(), F.count(F.lit(1)).cast("bigint").alias("lines")))


def monthly_sales(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    cal = F.broadcast(dim_date.select("date_sk", "year", "month", "month_name"))
    return (fact_sales.join(cal, "date_sk").groupBy("year", "month", "month_name")
            .agg(*_sales_measures(), F.count_distinct("user_id").alias("customers")))


def revenue_by_age_group(fact_sales: DataFrame, staged_users: DataFrame) -> DataFrame:
    """Each sale takes the age band of its user's current (staged) age."""
    bands = staged_users.select("user_id", age_group(F.col("age")).alias("age_group"))
    return (fact_sales.join(bands, "user_id").groupBy("age_group")
            .agg(*_sales_measures(), F.count_distinct("user_id").alias("customers")))


def revenue_by_price_category(fact_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    tiers = dim_products.select("product_id", "price_category")
    return (fact_sales.join(tiers, "product_id").groupBy("price_category")
            .agg(F.sum("quantity").cast("bigint").alias("units"), *_sales_measures()))


def revenue_by_country(fact_sales: DataFrame, staged_users: DataFrame) -> DataFrame:
    return (fact_sales.join(staged_users.select("user_id", "country"), "user_id").groupBy("country")
            .agg(*_sales_measures(), F.count_distinct("user_id").alias("customers")))


def orders_by_status_payment(staged_orders: DataFrame) -> DataFrame:
    return staged_orders.groupBy("status", "payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("total_amount").cast("double").alias("order_value"))


def events_by_device_browser(fact_events: DataFrame) -> DataFrame:
    return fact_events.groupBy("device", "browser").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"))


def event_type_daily_counts(fact_events: DataFrame) -> DataFrame:
    return fact_events.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), F.count_distinct("user_id").alias("users"))


def referrer_daily_sessions(fact_events: DataFrame) -> DataFrame:
    """Null referrers form their own group (groupBy keeps null as a key)."""
    return fact_events.groupBy("event_date", "referrer").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).cast("bigint").alias("events"))


def order_total_vs_lines(staged_orders: DataFrame, staged_items: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Staged orders whose header total differs from the sum of their staged lines."""
    lines = staged_items.groupBy("order_id").agg(F.sum("total").alias("_lines"))
    j = staged_orders.select("order_id", "total_amount").join(lines, "order_id", "left")
    money = "decimal(12,2)"
    total = F.col("total_amount").cast(money)
    line_total = F.coalesce(F.col("_lines"), F.lit(0)).cast(money)
    gap = (total - line_total).cast(money)
    return (j.select("order_id", total.alias("total_amount"), line_total.alias("line_total"), gap.alias("gap"))
            .where(F.abs(F.col("gap")) > F.lit(tolerance)))


def products_bought_together(fact_sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than chance (``lift``) they do.

    The fact holds one line per order and product. Pairs are counted before they are shuffled, so what
    moves follows the number of different pairs; adaptive execution splits a very large order's join.
    """
    lines = fact_sales.select("order_id", "product_id").distinct()
    pairs = lines.withColumnRenamed("product_id", "product_a").join(lines.withColumnRenamed("product_id", "product_b"), "order_id")
    together = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    sold = lines.groupBy("product_id").agg(F.count("*").alias("orders"))
    counted = together.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
    orders = lines.agg(F.count_distinct("order_id").cast("double")).scalar()
    lift = F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
