"""Reports over the star schema of a single load of every collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.jobs.common import RUN_DATE, RUN_TS, sources
from emporia.operators import analytics as A
from emporia.operators import behaviour as B
from emporia.plans.star import build_star


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return build_star(spark, sources(spark, folder), RUN_TS, RUN_DATE)


def _loaded_events(star: dict[str, DataFrame]) -> DataFrame:
    return star["stg_shop_events"].join(star["dds_fact_events"].select("event_id"), "event_id", "left_semi")


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return A.sales_by_weekday(s["dds_fact_sales"], s["dds_dim_date"]).select(
        "day_of_week", "day_name", "is_weekend", "revenue", "orders", "lines")


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return A.monthly_sales(s["dds_fact_sales"], s["dds_dim_date"]).select(
        "year", "month", "month_name", "revenue", "orders", "customers")


def revenue_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return A.revenue_by_age_group(s["dds_fact_sales"], s["stg_shop_users"])


def revenue_by_price_category(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return A.revenue_by_price_category(s["dds_fact_sales"], s["dds_dim_products"]).select(
        "price_category", "units", "revenue", "orders")


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return A.revenue_by_country(s["dds_fact_sales"], s["stg_shop_users"])


def orders_by_status_payment(spark: SparkSession, folder: str) -> DataFrame:
    return A.orders_by_status_payment(_star(spark, folder)["stg_shop_orders"])


def events_by_device_browser(spark: SparkSession, folder: str) -> DataFrame:
    return A.events_by_device_browser(_star(spark, folder)["dds_fact_events"])


def event_type_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.event_type_daily_counts(_star(spark, folder)["dds_fact_events"])


def referrer_daily_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return A.referrer_daily_sessions(_star(spark, folder)["dds_fact_events"])


def order_total_vs_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = _star(spark, folder)
    return A.order_total_vs_lines(s["stg_shop_orders"], s["stg_shop_order_items"])


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per traffic source that get from a product view to a purchase, over all loaded events."""
    return B.session_funnel(_loaded_events(_star(spark, folder)))


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return B.weekly_cohorts(_star(spark, folder)["dds_fact_events"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, to recommend companions on a product's page."""
    return A.products_bought_together(_star(spark, folder)["dds_fact_sales"])


def revenue_by_traffic_source(spark: SparkSession, folder: str) -> DataFrame:
    """What each traffic source brings, by the last visit before an order."""
    s = _star(spark, folder)
    return B.revenue_by_traffic_source(s["dds_fact_sales"], s["stg_shop_orders"], _loaded_events(s))
