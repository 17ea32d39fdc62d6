"""Corrections of loaded sales lines whose order was corrected later.

The sales fact is filled insert-only, so a line keeps the quantity and amount it had when it
was loaded. The latest version of an order says what they should be; a product that it no longer
holds counts as zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.calendar import to_money
from emporia.plans.warehouse import Warehouse

_LINE = ["order_id", "product_id"]


def latest_lines(valid_orders: DataFrame) -> DataFrame:
    """Quantity and amount of every product in the newest valid version of each order; its last item counts."""
    newest = valid_orders.groupBy("order_id").agg(F.max_by("items", "_id").alias("items"))
    items = newest.select("order_id", F.posexplode("items").alias("position", "item"))
    last = items.groupBy("order_id", F.col("item.product_id").alias("product_id")).agg(F.max_by("item", "position").alias("item"))
    return last.select(*_LINE, F.col("item.quantity").alias("corrected_quantity"), to_money(F.col("item.total")).alias("corrected_amount"))


def differing_lines(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Loaded lines whose quantity or amount is not that of the newest order version."""
    zero = F.lit(0)
    j = sales.select(*_LINE, "sale_date", F.col("quantity").alias("loaded_quantity"), F.col("amount").alias("loaded_amount")).join(latest, _LINE, "left")
    found = j.withColumns({"corrected_quantity": F.coalesce("corrected_quantity", zero),
                           "corrected_amount": F.coalesce("corrected_amount", zero.cast("decimal(10,2)"))})
    return found.where("loaded_quantity != corrected_quantity OR loaded_amount != corrected_amount")


def restate_sales(wh: Warehouse, valid_orders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Write the corrected values to the sales fact, and the corrections to ``sales_corrections``; returns this run's.

    Only the dates that hold a correction are written again; their other lines stay as they were.
    ``loaded_at`` of a corrected line becomes ``run_ts``. A run that finds nothing to correct changes nothing.
    """
    sales = wh.read("dds_fact_sales")
    found = differing_lines(sales, latest_lines(valid_orders)).withColumn("corrected_at", F.lit(run_ts).cast("timestamp"))
    wh.stage_append("sales_corrections", found)
    found = wh.staged("sales_corrections").drop("_change", "corrected_at")
    # at most one value per calendar day
    days = [row[0] for row in found.select("sale_date").distinct().collect()]
    if days:
        keys = [int(day.strftime("%Y%m%d")) for day in days]
        new = found.select(*_LINE, "corrected_quantity", "corrected_amount")
        rows = sales.where(F.col("date_sk").isin(keys)).join(new, _LINE, "left")
        corrected = F.col("corrected_quantity").isNotNull()
        rows = rows.withColumns({
            "loaded_at": F.when(corrected, F.lit(run_ts).cast("timestamp")).otherwise(F.col("loaded_at")),
            "quantity": F.coalesce("corrected_quantity", "quantity"), "amount": F.coalesce("corrected_amount", "amount")})
        wh.stage_partitions("dds_fact_sales", rows, keys)
    wh.commit()
    return found
