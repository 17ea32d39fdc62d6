"""Physical plans: no Python UDFs, filters and columns pushed into the scans."""

import datetime as dt

from emporia.jobs import warehouse_jobs


def plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scans_prune_fact_partitions(spark, data_dir):
    from emporia.jobs.common import loaded_warehouse
    from emporia.operators import marts as M
    wh = loaded_warehouse(spark, f"{data_dir}/sf0.001", "plans")
    p = plan(M.daily_sales(wh.read("dds_fact_sales"), dt.date(2026, 12, 31)))
    assert "PartitionFilters: [isnotnull(date_sk" in p and "(date_sk#" in p
    assert "ReadSchema: struct<order_id:string,user_id:string,sale_date:date,amount:decimal(10,2)>" in p


def test_a_sales_mart_never_opens_the_events(spark, data_dir, monkeypatch):
    from emporia.plans.warehouse import Warehouse
    plans, write = [], Warehouse._write
    monkeypatch.setattr(Warehouse, "_write", lambda self, table, df, *rest, **kw: plans.append(plan(df)) or write(self, table, df, *rest, **kw))
    assert warehouse_jobs.daily_sales(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(plans) == 1 and "shop_orders" in plans[0] and "shop_events" not in plans[0]
