"""Jobs that load the warehouse once and report or read its tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import schemas
from emporia.jobs.common import RUN_DATE, RUN_TS, loaded_warehouse, new_warehouse, refreshed_warehouse, sources
from emporia.operators import facts as FX
from emporia.operators import marts as M
from emporia.operators import merge
from emporia.operators import validation as V
from emporia.operators.integrity import integrity_checks
from emporia.plans.ingest import quarantine_rows, table_counts
from emporia.plans.publish import Target
from emporia.plans.publish import publish_marts as publish
from emporia.plans.refresh import mart_counts, read_mart
from emporia.plans.refresh import refresh_marts as refresh
from emporia.plans.star import build_star
from emporia.plans.warehouse import Warehouse
from emporia.session import work_dir

INGEST_REPORT_TABLES = schemas.INGEST_TABLES


# ------------------------------------------------------------------ validation
def valid_users(spark: SparkSession, folder: str) -> DataFrame:
    """User rows passing the user contract, unchanged."""
    return V.valid_rows(sources(spark, folder)["users"], "users")


def valid_products(spark: SparkSession, folder: str) -> DataFrame:
    return V.valid_rows(sources(spark, folder)["products"], "products")


def valid_orders(spark: SparkSession, folder: str) -> DataFrame:
    return V.valid_rows(sources(spark, folder)["orders"], "orders")


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    return V.valid_rows(sources(spark, folder)["events"], "events")


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed field of every rejected row, after quarantining the rejects."""
    wh = new_warehouse(spark, "quarantine")
    q = wh.stage_replace("quarantine", quarantine_rows(sources(spark, folder), RUN_TS))
    wh.commit()
    return q.select("collection", "_id", "entity_key", F.explode("failed_fields").alias("field"))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.validation_report(sources(spark, folder))


# ------------------------------------------------------------------ staging
def _staged(spark: SparkSession, table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    wh = new_warehouse(spark, table)
    out = wh.stage_replace(table, df)
    wh.commit()
    return out.select(*cols)


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    v = V.valid_rows(sources(spark, folder)["users"], "users")
    cols = [c for c in schemas.STG_USERS.fieldNames() if c != "first_arrival_at"]
    return _staged(spark, "stg_shop_users", merge.stage_users(v, None, RUN_TS), cols)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    v = V.valid_rows(sources(spark, folder)["products"], "products")
    return _staged(spark, "stg_shop_products", merge.stage_products(v, None, RUN_TS),
                   schemas.STG_PRODUCTS.fieldNames())


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    v = V.valid_rows(sources(spark, folder)["orders"], "orders")
    return _staged(spark, "stg_shop_orders", merge.stage_orders(v, None, RUN_TS), schemas.STG_ORDERS.fieldNames())


def flatten_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return merge.flatten_items(V.valid_rows(sources(spark, folder)["orders"], "orders"))


def upsert_order_items(spark: SparkSession, folder: str) -> DataFrame:
    flat = merge.flatten_items(V.valid_rows(sources(spark, folder)["orders"], "orders"))
    return _staged(spark, "stg_shop_order_items", merge.stage_order_items(flat, None, RUN_TS),
                   schemas.STG_ORDER_ITEMS.fieldNames())


def insert_new_events(spark: SparkSession, folder: str) -> DataFrame:
    v = V.valid_rows(sources(spark, folder)["events"], "events")
    wh = new_warehouse(spark, "stg_shop_events")
    out = wh.stage_append("stg_shop_events", merge.new_events(v, RUN_TS))
    wh.commit()
    return out.select(*schemas.STG_EVENTS.fieldNames())


# ------------------------------------------------------------------ star schema
def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every collection once into an empty warehouse; rows per written table."""
    wh = loaded_warehouse(spark, folder, "ingest")
    return table_counts(wh, INGEST_REPORT_TABLES)


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Creates every staging, star and mart table empty where missing; lists them."""
    wh = new_warehouse(spark, "create")
    wh.ensure(schemas.ALL_TABLES)
    rows = [(name, ", ".join(keys), part, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in s.fields))
            for name, (s, keys, part) in schemas.ALL_TABLES.items()]
    listing = spark.createDataFrame(rows, "table_name string, key string, partition_by string, columns string")
    return listing.join(table_counts(wh, schemas.ALL_TABLES), "table_name")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder, "dim-products")
    return wh.read("dds_dim_products").select("product_id", "name", "category", "price", "price_category")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder, "fact-sales")
    return wh.read("dds_fact_sales").select("order_id", "product_id", "user_id", "sale_date", "date_sk",
                                            "quantity", "amount")


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder, "fact-events")
    return wh.read("dds_fact_events").select("event_id", "user_id", "event_date", "date_sk", "event_type",
                                             "session_id", "page", "device", "browser", "referrer")


def pending_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines that cannot enter the sales fact yet, kept for the next run."""
    wh = loaded_warehouse(spark, folder, "pending-sales")
    return FX.pending_sales(wh.read("stg_shop_order_items"), wh.read("stg_shop_orders"),
                            wh.read("stg_shop_users"), wh.read("stg_shop_products"), wh.read("dds_fact_sales"))


def pending_events(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder, "pending-events")
    return FX.pending_events(wh.read("stg_shop_events"), wh.read("dds_fact_events"))


def integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder, "integrity")
    return integrity_checks(wh)


# ------------------------------------------------------------------ marts
def _mart(spark: SparkSession, folder: str, mart: str) -> DataFrame:
    """One mart over a single load. The star schema is not stored, so Spark reads only what the mart needs."""
    wh = new_warehouse(spark, mart)
    star = build_star(spark, sources(spark, folder), RUN_TS, RUN_DATE)
    refresh(wh, RUN_DATE, RUN_TS, tables=star, marts=[mart])
    return read_mart(wh, mart).drop("refreshed_on", "loaded_at")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, customers and mean line value per day over the trailing 31 dates."""
    return _mart(spark, folder, "dm_daily_sales")


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "dm_category_performance")


def user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "dm_user_behavior")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "dm_top_products")


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, "dm_daily_active_users")


def new_users_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Users per date of their first valid record, over the trailing 31 dates."""
    v = V.valid_rows(sources(spark, folder)["users"], "users")
    firsts = M.first_valid_dates(v)
    return (firsts.where(F.col("date") >= F.lit(M.window_start(RUN_DATE)))
            .groupBy("date").agg(F.count("*").cast("bigint").alias("new_users")))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the warehouse, refreshes the five marts and reports rows per mart."""
    wh = refreshed_warehouse(spark, folder, "refresh")
    return mart_counts(wh)


def dashboard_measures(spark: SparkSession, folder: str) -> DataFrame:
    wh = refreshed_warehouse(spark, folder, "measures")
    return M.dashboard_measures(read_mart(wh, "dm_daily_sales"), read_mart(wh, "dm_daily_active_users"),
                                read_mart(wh, "dm_user_behavior"))


def dashboard_measures_by_week(spark: SparkSession, folder: str) -> DataFrame:
    wh = refreshed_warehouse(spark, folder, "measures-by-week")
    return M.dashboard_measures_by_week(read_mart(wh, "dm_daily_sales"), read_mart(wh, "dm_daily_active_users"),
                                        read_mart(wh, "dm_user_behavior"))


def publish_marts(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Publishes the five marts, by default to a new catalog database, and reports what arrived."""
    wh = refreshed_warehouse(spark, folder, "publish")
    if target is None:
        place = work_dir(spark, "published_marts")
        target = Target(database=place.rsplit("/", 1)[1].replace("-", "_"))
        spark.sql(f"CREATE DATABASE `{target.database}` LOCATION '{place}'")
    return publish(wh, target)
