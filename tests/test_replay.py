"""Replaying daily runs in one plan leaves the same warehouse as running them one by one."""

import datetime as dt

from pyspark.sql import functions as F

from emporia.functions.calendar import arrival_date
from emporia.plans.ingest import ingest
from emporia.plans.replay import DailyRuns, replay
from emporia.plans.warehouse import Warehouse
from emporia.session import work_dir
from tests import fixture as FX

DAY1, DAY2, DAY3 = FX.ts("2024-01-28", 9), FX.ts("2024-01-29", 9), FX.ts("2024-01-30", 9)


def three_days(spark):
    """Users, products and orders spread over three arrival days, with late dimensions and resends."""
    users = [FX.user("u1", 24, 1, DAY1), FX.user("u2", 30, 2, DAY3),
             FX.user("u1", 25, 3, DAY2, email="new@example.com"), FX.user("u3", 40, 4, DAY2),
             FX.user("u3", 40, 5, DAY3)]
    products = [FX.product("A", "Books", 10.0, 1, DAY1), FX.product("B", "Toys", 60.0, 2, DAY2),
                FX.product("A", "Books", 12.0, 3, DAY3)]
    orders = [
        FX.order("O1", "u1", "2024-01-28", [FX.item("A", 1, 10.0), FX.item("B", 1, 60.0)], 70.0, 1, arrival=DAY1),
        FX.order("O2", "u2", "2024-01-28", [FX.item("A", 2, 10.0)], 20.0, 2, arrival=DAY1),
        FX.order("O1", "u1", "2024-01-28", [FX.item("A", 3, 10.0)], 30.0, 3, status="shipped", arrival=DAY2),
        FX.order("O3", "u3", "2024-01-29", [FX.item("A", 1, 12.0)], 12.0, 4, arrival=DAY3),
    ]
    events = [FX.event("e1", "u1", "s1", "2024-01-28", "view_product", 1, DAY1),
              FX.event("e2", "u2", "s2", "2024-01-28", "purchase", 2, DAY1),
              FX.event("e1", "u1", "s9", "2024-01-28", "purchase", 3, DAY2)]
    return FX.frames(spark, users, products, orders, events)


def stepwise(spark, frames):
    wh = Warehouse(spark, work_dir(spark, "stepwise"))
    for day in (DAY1, DAY2, DAY3):
        d = day.date()
        batch = {c: df.where(arrival_date() == F.lit(d)) for c, df in frames.items()}
        end = dt.datetime.combine(d, dt.time(23, 59, 59), dt.timezone.utc)
        ingest(wh, batch, end, d)
    return wh


def keyed(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_replay_matches_stepwise(spark):
    frames = three_days(spark)
    wh = stepwise(spark, frames)
    rep = replay(spark, frames, DailyRuns())
    checks = {
        "stg_shop_users": ["user_id", "age", "email", "created_at"],
        "stg_shop_products": ["product_id", "price", "created_at"],
        "stg_shop_orders": ["order_id", "user_id", "status", "total_amount"],
        "stg_shop_order_items": ["order_id", "product_id", "quantity", "total"],
        "stg_shop_events": ["event_id", "session_id"],
        "dds_dim_users": ["user_id", "version", "age", "valid_from", "valid_to", "is_current", "user_sk"],
        "dds_fact_sales": ["order_id", "product_id", "quantity", "amount", "load_date", "user_sk"],
        "dds_fact_events": ["event_id", "session_id", "load_date", "user_sk"],
        "quarantine": ["collection", "_id"],
    }
    for table, cols in checks.items():
        assert keyed(rep[table], cols) == keyed(wh.read(table), cols), table


def test_late_dimensions_wait(spark):
    rep = replay(spark, three_days(spark), DailyRuns())
    sales = {(r.order_id, r.product_id): r for r in rep["dds_fact_sales"].collect()}
    # O1 line B waits one day for product B; O2 waits two days for user u2.
    assert sales[("ORD_0000000000O1", "PROD_0000000B")].load_date == dt.date(2024, 1, 29)
    assert sales[("ORD_0000000000O2", "PROD_0000000A")].load_date == dt.date(2024, 1, 30)
    # Loaded lines keep the values staged when they were loaded.
    assert sales[("ORD_0000000000O1", "PROD_0000000A")].quantity == 1
