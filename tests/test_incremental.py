"""Runs that read and write what their batch touches. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporia import schemas
from emporia.functions.calendar import arrival_date
from emporia.operators.corrections import restate_sales
from emporia.operators.validation import valid_rows
from emporia.plans.change_log import change_log, run_changes
from emporia.plans.ingest import ingest, table_counts
from emporia.plans.warehouse import Warehouse
from emporia.session import work_dir
from tests import fixture as FX
from tests.test_plans import plan
from tests.test_replay import DAY1, DAY2, DAY3, three_days

A, B = "PROD_0000000A", "PROD_0000000B"


def run(wh, frames, day):
    batch = {c: df.where(arrival_date() == F.lit(day.date())) for c, df in frames.items()}
    ingest(wh, batch, dt.datetime.combine(day.date(), dt.time(23, 59, 59), dt.timezone.utc), day.date())


@pytest.fixture(scope="module")
def shop(spark):
    """Three daily runs, and what stood on the list of waiting lines after each."""
    frames, waiting = three_days(spark), []
    wh = Warehouse(spark, work_dir(spark, "incremental"))
    for day in (DAY1, DAY2, DAY3):
        run(wh, frames, day)
        waiting.append({(r.order_id[-2:], r.product_id) for r in wh.read("waiting_sales").where("waiting").collect()})
    return wh, frames, waiting


def test_lines_wait_until_their_user_or_product_arrives(shop):
    wh, _, waiting = shop
    assert waiting == [{("O1", B), ("O2", A)}, {("O2", A)}, set()]
    assert wh.read("waiting_events").where("waiting").count() == 0
    assert wh.read("dds_fact_events").where("event_id = 'e2'").first().load_date == DAY3.date()


def test_a_run_appends_only_the_rows_it_touches(shop):
    wh, frames, _ = shop
    before = {t: wh.segments(t) for t in schemas.INGEST_TABLES}
    one = {c: df.where(F.lit(False)) for c, df in frames.items()} | {
        "users": wh.spark.createDataFrame([tuple(FX.user("u1", 26, 9, DAY3).values())], schemas.USERS)}
    ingest(wh, one, FX.RUN_TS, FX.RUN_DATE)
    for t, segments in before.items():
        assert wh.segments(t)[:-1] == segments, t
    added = {t: wh.changes(t, wh.snapshot()["version"]).count() for t in before}
    assert {t: n for t, n in added.items() if n} == {"stg_shop_users": 1, "dds_dim_users": 2}
    assert {r.user_id: r.age for r in wh.read("stg_shop_users").collect()}["u1"] == 26


def test_only_matching_rows_of_a_table_are_shuffled(shop):
    wh, _, _ = shop
    wanted = wh.keep(wh.spark.createDataFrame([("u1",)], "user_id string"))
    text = plan(wh.read_matching("stg_shop_users", wanted))
    # the scan meets the broadcast keys before the one exchange, which takes the newest row of each key
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert text.count("Exchange hashpartitioning") == 1
    assert text.index("Exchange hashpartitioning") < text.index("BroadcastHashJoin")
    wh.rollback()


def test_compaction_keeps_the_current_rows(shop):
    wh, _, _ = shop
    rows = {t: sorted(map(str, wh.read(t).collect())) for t in schemas.INGEST_TABLES}
    wh.compact(schemas.INGEST_TABLES)
    assert {len(wh.segments(t)) for t in schemas.INGEST_TABLES} == {1}
    assert rows == {t: sorted(map(str, wh.read(t).collect())) for t in schemas.INGEST_TABLES}


def test_a_warehouse_without_the_list_of_waiting_rows_gets_it(spark):
    frames = three_days(spark)
    wh = Warehouse(spark, work_dir(spark, "older"))
    run(wh, frames, DAY1)
    older = Warehouse(spark, work_dir(spark, "older"))
    for t in schemas.INGEST_TABLES:
        older.stage_append(t, wh.read(t))
    older.commit()
    for day in (DAY2, DAY3):
        run(older, frames, day)
    assert older.read("dds_fact_sales").count() == 4 and older.read("dds_fact_events").count() == 2


def test_the_change_log_equals_what_the_runs_wrote(spark):
    frames = three_days(spark)
    wh, written = Warehouse(spark, work_dir(spark, "log")), []
    for day in (DAY1, DAY2, DAY3):
        run(wh, frames, day)
        written += run_changes(wh, wh.snapshot()["version"], day.date()).collect()
    logged = change_log(spark, frames).collect()
    assert sorted(map(tuple, logged)) == sorted(map(tuple, written))
    by_run = {(r.run_date.day, r.table_name): (r.inserted, r.updated) for r in logged}
    # u3 is resent unchanged on the last day; u1 changes on the second
    assert [by_run.get((d, "stg_shop_users")) for d in (28, 29, 30)] == [(1, 0), (1, 1), (1, 0)]
    assert by_run[29, "dds_dim_users"] == (2, 1) and by_run[30, "stg_shop_products"] == (0, 1)
    total = Counter()
    for r in logged:
        total[r.table_name] += r.inserted
    assert dict(total) == {r.table_name: r.row_count for r in table_counts(wh, schemas.INGEST_TABLES).collect() if r.row_count}


def test_corrected_orders_are_restated_once(spark):
    frames = three_days(spark)
    wh = Warehouse(spark, work_dir(spark, "restate"))
    for day in (DAY1, DAY2, DAY3):
        run(wh, frames, day)
    orders = valid_rows(frames["orders"], "orders")
    untouched = [s for s in wh.segments("dds_fact_sales")]
    found = {(r.order_id[-2:], r.product_id): tuple(r)[3:] for r in restate_sales(wh, orders, FX.RUN_TS).collect()}
    # the second version of O1 has three of A and none of B
    assert {k: (v[0], float(v[1]), v[2], float(v[3])) for k, v in found.items()} == {("O1", A): (1, 10.0, 3, 30.0), ("O1", B): (1, 60.0, 0, 0.0)}
    sales = {(r.order_id[-2:], r.product_id): (r.quantity, float(r.amount)) for r in wh.read("dds_fact_sales").collect()}
    assert sales == {("O1", A): (3, 30.0), ("O1", B): (0, 0.0), ("O2", A): (2, 20.0), ("O3", A): (1, 12.0)}
    kept = [s for s in wh.segments("dds_fact_sales") if s.endswith("date_sk=20240129")]
    assert len(kept) == 1 and kept[0].rsplit("/", 1)[0] in untouched
    assert restate_sales(wh, orders, FX.RUN_TS).count() == 0
