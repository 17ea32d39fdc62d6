"""The star schema of a single load, as lazy DataFrames.

For reports that only read the star schema, there is no need to store it: the whole
path from raw rows to an aggregate is one plan that Catalyst optimizes end to end,
pruning the columns each report does not use. The result equals what ``ingest``
stores for the same rows in an empty warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import dimensions as dims
from emporia.operators import facts
from emporia.operators import merge
from emporia.operators import validation as V


def build_star(spark: SparkSession, frames: dict[str, DataFrame], run_ts: dt.datetime,
               run_date: dt.date) -> dict[str, DataFrame]:
    valid = {c: V.valid_rows(frames[c], c) for c in ("users", "products", "orders", "events")}
    users = merge.stage_users(valid["users"], None, run_ts)
    products = merge.stage_products(valid["products"], None, run_ts)
    orders = merge.stage_orders(valid["orders"], None, run_ts)
    items = merge.stage_order_items(merge.flatten_items(valid["orders"]), None, run_ts)
    events = merge.new_events(valid["events"], run_ts)
    calendar = dims.calendar_for(spark, run_date)
    dim_products = dims.dim_products(products)
    dim_users = dims.changed_user_versions(None, users, run_date)
    sales = facts.sales_rows(facts.locate_sales(facts.order_lines(items, orders), dim_users, dim_products, calendar), run_date, run_ts)
    ev = facts.event_rows(facts.locate_events(events, dim_users, calendar), run_date, run_ts)
    return {
        "stg_shop_users": users, "stg_shop_products": products, "stg_shop_orders": orders,
        "stg_shop_order_items": items, "stg_shop_events": events, "dds_dim_date": calendar,
        "dds_dim_products": dim_products, "dds_dim_users": dim_users, "dds_fact_sales": sales,
        "dds_fact_events": ev,
    }
