"""Shared job parameters and warehouse builders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporia.plans.ingest import ingest
from emporia.plans.refresh import refresh_marts
from emporia.plans.warehouse import Warehouse
from emporia.session import prepare, work_dir
from emporia.sources.readers import read_sources

UTC = dt.timezone.utc
# Default clock of a run over the whole export: the logical run date, and a run
# time after every row has arrived.
RUN_DATE = dt.date(2026, 12, 31)
RUN_TS = dt.datetime(2027, 1, 6, tzinfo=UTC)


def sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    prepare(spark)
    return read_sources(spark, folder)


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, work_dir(spark, name))


def loaded_warehouse(spark: SparkSession, folder: str, name: str, run_date: dt.date = RUN_DATE,
                     run_ts: dt.datetime = RUN_TS) -> Warehouse:
    """A new warehouse holding one ingest of every row in ``folder``."""
    wh = new_warehouse(spark, name)
    ingest(wh, sources(spark, folder), run_ts, run_date)
    return wh


def refreshed_warehouse(spark: SparkSession, folder: str, name: str, run_date: dt.date = RUN_DATE,
                        run_ts: dt.datetime = RUN_TS) -> Warehouse:
    wh = loaded_warehouse(spark, folder, name, run_date, run_ts)
    refresh_marts(wh, run_date, run_ts)
    return wh
