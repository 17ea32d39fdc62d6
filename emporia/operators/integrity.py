"""Key, null and reference checks over a built warehouse.

Each check is one aggregate that returns the number of offending rows; the checks
are stacked into one frame. Repeated-key checks group by the key (a partial
aggregation, so a hot key costs one row per map task); reference checks are
anti-joins against the dimension keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia import schemas


def _check(name: str, df: DataFrame, expr) -> DataFrame:
    return df.agg(F.coalesce(expr, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations")


def repeated_key_rows(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once, counting every such row."""
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _check(name, per.where("n > 1"), F.sum("n"))


def orphans(name: str, fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    return _check(name, fact.join(dim.select(key), key, "left_anti"), F.count(F.lit(1)))


def null_rows(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t, df in tables.items():
        schema = schemas.ALL_TABLES[t][0]
        required = [f.name for f in schema.fields if not f.nullable]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        parts.append(df.agg(F.count_if(any_null).alias("n")))
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    return _check(name, stacked, F.sum("n"))


def integrity_checks(wh) -> DataFrame:
    r = wh.read
    users = r("dds_dim_users")
    current = users.groupBy("user_id").agg(F.count_if(F.coalesce("is_current", F.lit(False))).alias("c"))
    checks = [
        repeated_key_rows("stg_users_key", r("stg_shop_users"), ["user_id"]),
        repeated_key_rows("stg_products_key", r("stg_shop_products"), ["product_id"]),
        repeated_key_rows("stg_orders_key", r("stg_shop_orders"), ["order_id"]),
        repeated_key_rows("stg_items_key", r("stg_shop_order_items"), ["order_id", "product_id"]),
        repeated_key_rows("stg_events_key", r("stg_shop_events"), ["event_id"]),
        repeated_key_rows("dim_date_key", r("dds_dim_date"), ["date"]),
        repeated_key_rows("dim_products_key", r("dds_dim_products"), ["product_id"]),
        _check("dim_users_current", current.where("c != 1"), F.count(F.lit(1))),
        repeated_key_rows("fact_sales_key", r("dds_fact_sales"), ["order_id", "product_id"]),
        repeated_key_rows("fact_events_key", r("dds_fact_events"), ["event_id"]),
        orphans("fact_sales_user", r("dds_fact_sales"), users, "user_sk"),
        orphans("fact_sales_product", r("dds_fact_sales"), r("dds_dim_products"), "product_sk"),
        orphans("fact_sales_date", r("dds_fact_sales"), r("dds_dim_date"), "date_sk"),
        orphans("fact_events_user", r("dds_fact_events"), users, "user_sk"),
        orphans("fact_events_date", r("dds_fact_events"), r("dds_dim_date"), "date_sk"),
        null_rows("staging_nulls", {t: r(t) for t in schemas.STAGING_TABLES}),
    ]
    return reduce(lambda a, b: a.unionByName(b), checks)
