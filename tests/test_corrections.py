"""Edge cases of runs, documents, money and publication. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from emporia import schemas
from emporia.functions import rules
from emporia.plans import compaction
from emporia.plans.replay import PollRuns
from emporia.plans.warehouse import Warehouse
from emporia.session import prepare, work_dir

ARRIVED = f"{int(dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc).timestamp()):08x}" + "0" * 16


def test_polls_never_read_rows_without_a_time(spark):
    prepare(spark)
    at = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(ARRIVED, at), (ARRIVED, None)], "_id string, created_at timestamp")
    runs = PollRuns(at, at + dt.timedelta(hours=1))
    assert runs.assign(rows, "users").count() == 1


def test_money_that_rounds_up_to_the_limit_fails(spark):
    rows = spark.createDataFrame([(99_999_999.99,), (99_999_999.996,), (0.0,), (float("nan"),)], "lifetime_value double")
    assert [r[0] for r in rows.select(rules.user_rules()["lifetime_value"]).collect()] == [True, False, True, False]


def test_categories_are_those_of_the_run(spark):
    day = dt.date(2026, 11, 1)
    first = [(day, "Toys "), (day + dt.timedelta(days=2), "Toys")]
    products = spark.createDataFrame([("P", name, 5.0, f"{k}", dt.datetime.combine(at, dt.time(23))) for k, (at, name) in enumerate(first)],
                                     "product_id string, category string, price double, _id string, _first timestamp")
    late = day + dt.timedelta(days=45)
    sales = spark.createDataFrame([("A", "P", 1, 5.0, day, day), ("B", "P", 1, 5.0, late, day)],
                                  "order_id string, product_id string, quantity int, amount double, load_date date, sale_date date")
    runs = spark.createDataFrame([(day + dt.timedelta(days=k),) for k in range(60)], "run_date date")
    found = compaction.category_history(sales, compaction.product_versions(products), runs).collect()
    assert {(r.refreshed_on - day).days for r in found if r.category == "Toys "} == {0, 1}
    assert max(r.total_orders for r in found) == 1 and max(r.refreshed_on for r in found) == day + dt.timedelta(days=30)


def test_a_writer_that_started_from_an_older_version_is_refused(spark):
    root = work_dir(spark, "writers")
    empty = spark.createDataFrame([], schemas.ALL_TABLES["dm_daily_sales"][0])
    one, other = Warehouse(spark, root), Warehouse(spark, root)
    one.stage_replace("dm_daily_sales", empty)
    other.stage_replace("dm_daily_sales", empty)
    assert one.commit() == 1
    with pytest.raises(RuntimeError, match="another writer"):
        other.commit()
    assert one.claim_batch(1, {"a": 1}) == other.claim_batch(1, {"a": 2}) == {"a": 1}
