"""Reports, profiles, waiting rows and integrity checks over the hand-computed shop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.functions.calendar import readable_size
from emporia.operators import analytics as A
from emporia.operators import dimensions, facts, profiling
from emporia.operators.integrity import integrity_checks
from emporia.plans.ingest import ingest
from emporia.plans.star import build_star
from emporia.plans.warehouse import Warehouse
from emporia.session import work_dir
from emporia.sources.readers import extract_recent
from tests import fixture as FX

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    return {name: df.cache() for name, df in build_star(spark, FX.frames(spark), FX.RUN_TS, FX.RUN_DATE).items()}


def rows(df, *cols):
    values = lambda r: tuple(round(r[c], 2) if isinstance(r[c], float) else r[c] for c in cols or df.columns)
    return sorted(map(values, df.collect()), key=str)


def test_sales_by_calendar(star):
    sales, days = star["dds_fact_sales"], star["dds_dim_date"]
    assert rows(A.sales_by_weekday(sales, days)) == [
        (0, "Sunday   ", True, 50.0, 1, 1), (2, "Tuesday  ", False, 749.99, 2, 3), (6, "Saturday ", True, 99.98, 1, 1)]
    assert rows(A.monthly_sales(sales, days)) == [(2023, 12, "December ", 149.98, 2, 1), (2024, 1, "January  ", 749.99, 2, 2)]


def test_sales_by_customer_and_product(star):
    sales, users = star["dds_fact_sales"], star["stg_shop_users"]
    assert rows(A.revenue_by_age_group(sales, users)) == [("18-24", 299.97, 3, 1), ("25-34", 600.0, 1, 1)]
    assert rows(A.revenue_by_country(sales, users)) == [("UK", 899.97, 4, 2)]
    assert rows(A.revenue_by_price_category(sales, star["dds_dim_products"])) == [
        ("budget", 3, 149.97, 2), ("medium", 3, 150.0, 2), ("premium", 3, 600.0, 1)]


def test_orders(star):
    orders = star["stg_shop_orders"]
    assert rows(A.orders_by_status_payment(orders)) == [("cancelled", "card", 1, 800.0), ("delivered", "card", 4, 349.96)]
    # the second line of a repeated product replaces the first
    off = A.order_total_vs_lines(orders, star["stg_shop_order_items"]).collect()
    assert [(r.order_id[-2:], float(r.total_amount), float(r.line_total), float(r.gap)) for r in off] == [("O2", 800.0, 600.0, 200.0)]


def test_events(star):
    events = star["dds_fact_events"]
    assert rows(A.events_by_device_browser(events)) == [("mobile", "Chrome", 4, 2, 3)]
    days = [D(2024, 1, d) for d in (23, 24, 29, 30)]
    kinds = ["view_product", "view_product", "view_product", "add_to_cart"]
    assert rows(A.event_type_daily_counts(events)) == [(day, kind, 1, 1) for day, kind in zip(days, kinds, strict=True)]
    assert rows(A.referrer_daily_sessions(events)) == [(day, None, 1, 1, 1) for day in days]


def test_what_waits_and_why(star):
    found = facts.pending_sales(*[star[t] for t in ("stg_shop_order_items", "stg_shop_orders", "stg_shop_users", "stg_shop_products", "dds_fact_sales")])
    assert rows(found) == [("ORD_0000000000O5", "PROD_0000000A", False, True, False)]
    loaded = star["dds_fact_events"].where("event_id != 'e3'")
    assert rows(facts.pending_events(star["stg_shop_events"], loaded)) == [("e3", "u3", D(2024, 1, 24))]


def test_profiles_of_the_feed(spark):
    frames = FX.frames(spark)
    assert rows(profiling.collection_counts(frames)) == [("events", 6), ("orders", 6), ("products", 3), ("users", 5)]
    lags = {(r.collection, r.bucket): (r["rows"], r.max_lag_seconds) for r in profiling.arrival_lag_histogram(frames).collect()}
    assert lags["products", "under_1m"] == (3, 0.0) and lags["orders", "1h_1d"] == (4, 3_600.0)
    assert lags["orders", "over_1d"] == (2, 31 * 86_400 + 3_600.0)
    assert rows(profiling.duplicate_events(frames["events"]), "event_id", "deliveries", "distinct_ids", "conflicting") == [("e2", 2, 2, True)]
    # all orders arrived at 13:00; four of them were placed at 12:00 that day
    recent = [extract_recent(frames["orders"], "orders", FX.ARRIVAL, dt.timedelta(minutes=m)) for m in (60, 59)]
    assert [{r.order_id[-2:] for r in one.collect()} for one in recent] == [{"O1", "O2", "O5", "O6"}, set()]


def test_the_calendar_spans_three_years(spark):
    days = dimensions.calendar_for(spark, D(2024, 1, 30))
    assert tuple(days.agg(F.min("date"), F.max("date"), F.count("*")).first()) == (D(2023, 1, 1), D(2026, 1, 1), 1_097)
    assert tuple(days.where("date = '2024-02-29'").first()) == (20240229, D(2024, 2, 29), 2024, 1, 2, "February ", 29, 4, "Thursday ", 9, False)


def test_sizes_are_readable(spark):
    sizes = spark.createDataFrame([(0,), (1_023,), (1_024,), (1_572_864,), (1 << 40,)], "b bigint")
    assert [r[0] for r in sizes.select(readable_size(F.col("b"))).collect()] == ["0.00 B", "1023.00 B", "1.00 KiB", "1.50 MiB", "1.00 TiB"]


def test_checks_count_what_is_broken(spark):
    wh = Warehouse(spark, work_dir(spark, "broken"))
    ingest(wh, FX.frames(spark), FX.RUN_TS, FX.RUN_DATE)
    broken = wh.read("dds_fact_sales").where("product_id = 'PROD_0000000C'").withColumn("user_sk", F.lit(1))
    wh.stage_append("dds_fact_sales", broken)
    wh.stage_append("stg_shop_events", wh.read("stg_shop_events").where("event_id = 'e1'"))
    wh.commit()
    found = {r.check_name: r.violations for r in integrity_checks(wh).collect()}
    assert {name: n for name, n in found.items() if n} == {"fact_sales_key": 2, "fact_sales_user": 1, "stg_events_key": 2}
