"""Publication of the marts to tables outside the warehouse, through any Spark data source."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.plans.refresh import MARTS, read_mart
from emporia.plans.warehouse import Warehouse

#: What each mart's rows add up to; active users have no revenue.
REVENUE = {"dm_daily_sales": "total_revenue", "dm_category_performance": "total_revenue", "dm_user_behavior": "total_spent",
           "dm_top_products": "total_revenue"}


@dataclass(frozen=True)
class Target:
    """Where published tables go.

    With ``database`` they become tables of that catalog database. Otherwise ``options`` name the place, with ``{table}``
    for the table's name: ``Target("jdbc", {"url": ..., "dbtable": "shop.{table}", "truncate": "true"})`` or
    ``Target("parquet", {"path": "s3a://reports/{table}"})``.
    """

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    database: str | None = None

    def _options(self, table: str) -> dict[str, str]:
        return {name: value.replace("{table}", table) for name, value in self.options.items()}

    def write(self, rows: DataFrame, table: str) -> None:
        """Replace the target table's rows."""
        writer = rows.write.format(self.format).options(**self._options(table)).mode("overwrite")
        if self.database:
            writer.saveAsTable(f"`{self.database}`.`{table}`")
        else:
            writer.save()

    def read(self, spark, table: str) -> DataFrame:
        if self.database:
            return spark.table(f"`{self.database}`.`{table}`")
        return spark.read.format(self.format).options(**self._options(table)).load()


def publish_marts(wh: Warehouse, target: Target, marts: list[str] = MARTS) -> DataFrame:
    """Write each mart, as its readers see it, to ``target``; returns rows and revenue per mart as read back from there."""
    for mart in marts:
        target.write(read_mart(wh, mart), mart)
    return reduce(DataFrame.unionByName, [target.read(wh.spark, mart).agg(
        F.count("*").alias("row_count"),
        (F.sum(REVENUE[mart]) if mart in REVENUE else F.lit(None)).cast("double").alias("revenue"),
    ).select(F.lit(mart).alias("mart_name"), "row_count", "revenue") for mart in marts])
