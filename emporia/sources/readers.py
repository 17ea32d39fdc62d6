"""Readers for the raw shop collections and the five-minute lookback extract.

Each collection is read with its explicit schema, so scans never infer types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia import schemas
from emporia.functions.calendar import arrival_ts

# File name of each collection inside a source folder.
COLLECTION_FILES = {
    "users": "shop_users",
    "products": "shop_products",
    "orders": "shop_orders",
    "events": "shop_events",
    "documents": "shop_documents",
}


def read_collection(spark: SparkSession, path: str, collection: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """Read one collection from ``path`` with its fixed schema.

    ``fmt`` and ``options`` pass through to the data source, so JSON lines, ORC or a
    connector can stand in for Parquet.
    """
    schema = schemas.DOCUMENTS if collection == "documents" else schemas.SOURCES[collection]
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def source_path(folder: str, collection: str) -> str:
    return f"{folder.rstrip('/')}/{COLLECTION_FILES[collection]}.parquet"


def read_sources(spark: SparkSession, folder: str, collections=("users", "products", "orders", "events"),
                 ) -> dict[str, DataFrame]:
    """The raw collections of a source folder, keyed by collection name."""
    return {c: read_collection(spark, source_path(folder, c), c) for c in collections}


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp") if not isinstance(value, Column) else value


def arrived_by(df: DataFrame, cutoff) -> DataFrame:
    """Rows whose arrival second (from ``_id``) is at or before ``cutoff``."""
    return df.where(arrival_ts() <= _ts(cutoff))


def extract_recent(df: DataFrame, collection: str, run_ts: dt.datetime,
                   lookback: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Rows a poll at ``run_ts`` reads: arrived by then, business time within the lookback.

    The lower bound is inclusive and there is no upper bound; a null business time
    never qualifies. The document id is dropped, as the poll does.
    """
    col = schemas.BUSINESS_TIME[collection]
    start = run_ts - lookback
    return arrived_by(df, run_ts).where(F.col(col) >= _ts(start)).drop("_id")
