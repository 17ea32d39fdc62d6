"""The hand-computed shop through ingest, mart refresh and measures."""

import datetime as dt

import pytest

from emporia.operators import marts as M
from emporia.plans.ingest import ingest, table_counts
from emporia.plans.refresh import read_mart, refresh_marts
from emporia.plans.warehouse import Warehouse
from emporia.session import work_dir
from tests import fixture as FX

D = dt.date


@pytest.fixture(scope="module")
def wh(spark):
    w = Warehouse(spark, work_dir(spark, "golden"))
    ingest(w, FX.frames(spark), FX.RUN_TS, FX.RUN_DATE)
    refresh_marts(w, FX.RUN_DATE, FX.RUN_TS)
    return w


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_table_counts(wh):
    counts = {r.table_name: r.row_count for r in table_counts(wh, ["stg_shop_users", "stg_shop_products",
              "stg_shop_orders", "stg_shop_order_items", "stg_shop_events", "dds_fact_sales",
              "dds_fact_events"]).collect()}
    assert counts == {"stg_shop_users": 4, "stg_shop_products": 3, "stg_shop_orders": 5,
                      "stg_shop_order_items": 6, "stg_shop_events": 4, "dds_fact_sales": 5,
                      "dds_fact_events": 4}


def test_dimensions(wh):
    assert rows(wh.read("dds_dim_users"), "user_id", "age_group") == [
        ("u1", "18-24"), ("u2", "25-34"), ("u3", "50+"), ("u5", "35-49")]
    assert rows(wh.read("dds_dim_products"), "product_id", "price_category") == [
        ("PROD_0000000A", "budget"), ("PROD_0000000B", "medium"), ("PROD_0000000C", "premium")]


def test_daily_sales(wh):
    got = rows(read_mart(wh, "dm_daily_sales"), "sale_date", "total_revenue", "total_orders", "unique_customers",
               "avg_order_value")
    assert [g[:4] for g in got] == [(D(2023, 12, 31), 50.0, 1, 1), (D(2024, 1, 30), 749.99, 2, 2)]
    assert got[1][4] == pytest.approx(249.996667, abs=1e-6)


def test_category_and_top_products(wh):
    cat = rows(read_mart(wh, "dm_category_performance"), "category", "total_units_sold", "total_revenue",
               "avg_price", "total_orders")
    assert [c[:3] + (c[4],) for c in cat] == [("Books", 4, 199.99, 2), ("Toys", 3, 600.0, 1)]
    assert cat[0][3] == pytest.approx(49.996667, abs=1e-6)
    top = rows(read_mart(wh, "dm_top_products"), "rank", "product_id", "total_quantity_sold", "total_revenue")
    assert top == [(1, "PROD_0000000C", 3, 600.0), (2, "PROD_0000000B", 3, 150.0), (3, "PROD_0000000A", 1, 49.99)]


def test_user_behavior(wh):
    got = rows(read_mart(wh, "dm_user_behavior"), "user_id", "total_events", "total_sessions", "total_orders",
               "total_spent", "first_active_date", "last_active_date")
    assert got == [("u1", 2, 1, 3, 299.97, D(2024, 1, 29), D(2024, 1, 30)),
                   ("u2", 0, 0, 1, 600.0, D(2024, 1, 30), D(2024, 1, 30)),
                   ("u3", 2, 2, 0, 0.0, D(2024, 1, 23), D(2024, 1, 24))]


def test_active_users(wh):
    got = rows(read_mart(wh, "dm_daily_active_users"), "date", "dau", "wau", "dau_wau_ratio", "new_users")
    assert got == [(D(2024, 1, 23), 1, 1, 1.0, 0), (D(2024, 1, 24), 1, 1, 1.0, 0),
                   (D(2024, 1, 29), 1, 2, 0.5, 0), (D(2024, 1, 30), 1, 2, 0.5, 4)]


def test_measures(wh):
    m = M.dashboard_measures(read_mart(wh, "dm_daily_sales"), read_mart(wh, "dm_daily_active_users"),
                             read_mart(wh, "dm_user_behavior")).first()
    assert m.total_revenue == pytest.approx(799.99)
    assert m.total_orders == 3
    assert m.avg_order_value == pytest.approx(149.998333, abs=1e-6)
    assert m.dau == 4
    assert m.retention == pytest.approx(75.0)
    assert m.avg_ltv == pytest.approx(299.99)


def test_rerun_changes_no_count(spark, wh):
    before = {r.table_name: r.row_count for r in table_counts(wh, ["quarantine", "dds_dim_users",
              "dds_fact_sales", "dds_fact_events", "stg_shop_events"]).collect()}
    w2 = Warehouse(spark, wh.root)
    ingest(w2, FX.frames(spark), FX.RUN_TS, FX.RUN_DATE)
    after = {r.table_name: r.row_count for r in table_counts(w2, list(before)).collect()}
    assert before == after
