"""Funnel, cohorts, measures by week, publication and the document feed, on hand-computed rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from emporia import schemas
from emporia.operators import analytics, behaviour, marts
from emporia.plans.feed import append_documents, collections, ingest_with_feed, store_collections
from emporia.plans.ingest import ingest, table_counts
from emporia.plans.publish import Target, publish_marts
from emporia.plans.refresh import refresh_marts
from emporia.plans.warehouse import Warehouse
from emporia.session import prepare, work_dir
from tests import fixture as FX

D = dt.date


def test_a_session_reaches_stages_in_order(spark):
    prepare(spark)
    visits = {
        "full": ("bing", ["view_product", "add_to_cart", "start_checkout", "purchase"]),
        "no checkout": ("bing", ["view_product", "add_to_cart", "purchase"]),
        "cart first": ("bing", ["add_to_cart", "view_product"]),
        "cart twice": (None, ["add_to_cart", "view_product", "search", "add_to_cart"]),
        "no view": ("mail", ["purchase"]),
    }
    rows = [(s, f"{s}{k}", kind, dt.datetime(2026, 12, 1, 0, k), source if k == 0 else "later")
            for s, (source, kinds) in visits.items() for k, kind in enumerate(kinds)]
    rows.append(("full", "tie", "add_to_cart", dt.datetime(2026, 12, 1, 0, 0), "later"))
    events = spark.createDataFrame(rows, "session_id string, event_id string, event_type string, timestamp timestamp, referrer string")
    found = {}
    for r in behaviour.session_funnel(events).collect():
        found.setdefault(r.referrer, {})[r.stage] = (r.sessions, r.conversion)
    assert [found["bing"][s] for s in behaviour.FUNNEL] == [(3, 1.0), (2, pytest.approx(2 / 3)), (1, pytest.approx(1 / 3)), (1, pytest.approx(1 / 3))]
    assert [found[None][s] for s in behaviour.FUNNEL] == [(1, 1.0), (1, 1.0), (0, 0.0), (0, 0.0)]
    assert set(found["mail"].values()) == {(0, None)} and len(found) == 3


def test_cohorts_return_in_later_weeks(spark):
    # 2026-12-07 is a Monday
    days = {"a": [6, 7, 13, 21], "b": [1, 1, 6], "c": [7, 8, 20]}
    events = spark.createDataFrame([(u, D(2026, 12, d)) for u, found in days.items() for d in found], "user_id string, event_date date")
    found = sorted(tuple(r) for r in behaviour.weekly_cohorts(events).collect())
    assert found == [(D(2026, 11, 30), 0, 2, 2, 1.0), (D(2026, 11, 30), 1, 2, 1, 0.5), (D(2026, 11, 30), 3, 2, 1, 0.5),
                     (D(2026, 12, 7), 0, 1, 1, 1.0), (D(2026, 12, 7), 1, 1, 1, 1.0)]


def test_products_bought_together_are_compared_with_chance(spark):
    baskets = {"o1": "abc", "o2": "ab", "o3": "a", "o4": "d", "o5": "ad"}
    lines = spark.createDataFrame([(o, p) for o, held in baskets.items() for p in held], "order_id string, product_id string")
    found = {(r.product_a + r.product_b): tuple(r)[2:] for r in analytics.products_bought_together(lines).collect()}
    assert found == {"ab": (2, 4, 2, 2 * 5 / 8), "ac": (1, 4, 1, 5 / 4), "bc": (1, 2, 1, 5 / 2), "ad": (1, 4, 2, 5 / 8)}
    assert analytics.products_bought_together(lines.limit(0)).count() == 0


def test_an_order_is_credited_to_the_last_visit_before_it(spark):
    prepare(spark)
    at = lambda day, hour: dt.datetime(2026, 12, day, hour)
    visits = [("u", "e1", at(1, 9), "bing"), ("u", "e3", at(3, 9), "mail"), ("u", "e2", at(3, 9), "ads"), ("u", "e4", at(5, 9), None),
              ("v", "e5", at(2, 9), "ads")]
    orders = [("o1", "u", at(1, 8)), ("o2", "u", at(1, 9)), ("o3", "u", at(3, 8)), ("o4", "u", at(4, 0)), ("o5", "u", at(5, 10)),
              ("o6", "v", at(1, 9)), ("o7", "w", at(9, 9)), ("o8", "u", at(3, 10))]
    events = spark.createDataFrame(visits, "user_id string, event_id string, timestamp timestamp, referrer string")
    staged = spark.createDataFrame([(o, t) for o, _, t in orders], "order_id string, created_at timestamp")
    sales = spark.createDataFrame([(o, u, k + 1) for k, (o, u, _) in enumerate(orders)] + [("o1", "u", 100)], "order_id string, user_id string, amount long")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in behaviour.revenue_by_traffic_source(sales, staged, events).collect()}
    assert found == {(False, None): (3, 3, 114.0), (True, "bing"): (2, 1, 5.0), (True, "mail"): (2, 1, 12.0), (True, None): (1, 1, 5.0)}


def test_measures_take_filters_and_grouping_columns(spark):
    daily = spark.createDataFrame([(D(2026, 12, 6), 10.0, 1, 10.0), (D(2026, 12, 7), 20.0, 2, 5.0), (D(2026, 12, 8), 30.0, 3, 15.0)],
                                  "sale_date date, total_revenue double, total_orders long, avg_order_value double")
    active = spark.createDataFrame([(D(2026, 12, 8), 4, 0.5)], "date date, dau long, dau_wau_ratio double")
    users = spark.createDataFrame([(D(2026, 12, 14), 8.0), (D(2026, 12, 20), 0.0)], "last_active_date date, total_spent double")
    weeks = {r.week_start.day: tuple(r)[1:] for r in marts.dashboard_measures_by_week(daily, active, users).collect()}
    assert weeks == {30: (10.0, 1, 10.0, None, None, None), 7: (50.0, 5, 10.0, 4, 50.0, None), 14: (None, None, None, None, None, 4.0)}
    assert tuple(marts.dashboard_measures(daily, active, users).first()) == (60.0, 6, 10.0, 4, 50.0, 4.0)
    busy = marts.measure(daily, ["total_orders"], {"busy": F.col("total_orders") > 2}, F.col("sale_date") >= D(2026, 12, 7))
    assert {tuple(r) for r in busy.collect()} == {(False, 2), (True, 3)}


@pytest.fixture(scope="module")
def refreshed(spark):
    products = [*FX.PRODUCTS[1:], FX.product("A", "Books", 49.99, 1) | {"name": 'Zoë\'s "best" '}]
    wh = Warehouse(spark, work_dir(spark, "publish"))
    ingest(wh, FX.frames(spark, products=products), FX.RUN_TS, FX.RUN_DATE)
    for k in range(2):
        refresh_marts(wh, FX.RUN_DATE, FX.RUN_TS + dt.timedelta(hours=k))
    return wh


@pytest.mark.parametrize("kind", ["catalog", "files"])
def test_published_marts_arrive_whole_and_once(spark, refreshed, kind):
    place = work_dir(spark, "published")
    target = Target("json", {"path": place + "/{table}"})
    if kind == "catalog":
        target = Target(database=place.rsplit("/", 1)[1].replace("-", "_"))
        spark.sql(f"CREATE DATABASE `{target.database}` LOCATION '{place}'")
    for _ in range(2):
        found = {r.mart_name: (r.row_count, r.revenue and round(r.revenue, 2)) for r in publish_marts(refreshed, target).collect()}
    assert found == {"dm_daily_sales": (2, 799.99), "dm_category_performance": (2, 799.99), "dm_user_behavior": (3, 899.97),
                     "dm_top_products": (3, 799.99), "dm_daily_active_users": (4, None)}
    rows = target.read(spark, "dm_top_products")
    assert "loaded_at" in rows.columns and 'Zoë\'s "best" ' in {r.product_name for r in rows.collect()}


def test_documents_join_the_collections_once(spark):
    price = lambda value: {"product_id": "PROD_0000000A", "name": "Atlas", "category": "Books", "price": value, "stock": "3", "rating": 4, "created_at": "2024-01-30T12:00:00Z"}
    same_id = FX.PRODUCTS[0]["_id"]
    rows = [(same_id, "products", json.dumps(price("12.50"))), ("f" * 24, "products", json.dumps(price(-1))),
            ("e" * 24, "Products", json.dumps(price(1))), ("d" * 24, "users", None)]
    documents = spark.createDataFrame([(i, c, FX.RUN_TS, b) for i, c, b in rows], schemas.DOCUMENTS)
    store = Warehouse(spark, work_dir(spark, "store"), schemas.COLLECTION_TABLES)
    store_collections(store, FX.frames(spark))
    wh, counts = Warehouse(spark, work_dir(spark, "feed")), []
    for _ in range(2):
        ingest_with_feed(wh, store, documents, FX.RUN_TS, FX.RUN_DATE)
        counts.append({r.table_name: r.row_count for r in table_counts(wh, schemas.INGEST_TABLES).collect()})
    plain = Warehouse(spark, work_dir(spark, "plain"))
    ingest(plain, FX.frames(spark), FX.RUN_TS, FX.RUN_DATE)
    without = {r.table_name: r.row_count for r in table_counts(plain, schemas.INGEST_TABLES).collect()}
    assert counts[0] == counts[1] == without | {"quarantine": without["quarantine"] + 3}
    # a document counts as later than a row with its _id
    prices = {r.product_id: float(r.price) for r in wh.read("stg_shop_products").collect()}
    assert prices["PROD_0000000A"] == 12.5
    assert collections(store)["products"].count() == 4 and append_documents(store, documents).count() == 3
