"""How visitors move through the shop: the funnel inside a session, the visit before an order, and the return of users week by week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FUNNEL = ("view_product", "add_to_cart", "start_checkout", "purchase")


def session_funnel(events: DataFrame, stages: tuple = FUNNEL) -> DataFrame:
    """Sessions per traffic source that reach each stage, every stage no earlier than the one before it.

    ``events`` hold session_id, event_id, event_type, timestamp and referrer. A session reaches a stage at its earliest
    matching event. Each stage is one join of that stage's events with the sessions still in the funnel, reduced
    to one row per session, so no session is gathered whole.
    """
    def at(stage: str) -> DataFrame:
        return events.where(F.col("event_type") == stage).select("session_id", F.col("timestamp").alias("at"))

    sources = events.groupBy("session_id").agg(F.min_by("referrer", F.struct("timestamp", "event_id")).alias("referrer"))
    reached = [at(stages[0]).groupBy("session_id").agg(F.min("at").alias("since"))]
    for stage in stages[1:]:
        later = at(stage).join(reached[-1], "session_id").where(F.col("at") >= F.col("since"))
        reached.append(later.groupBy("session_id").agg(F.min("at").alias("since")))
    depths = reduce(DataFrame.unionByName, [sources.select("session_id", "referrer", F.lit(0).alias("depth"))] + [
        rows.select("session_id", F.lit(None).cast("string").alias("referrer"), F.lit(k).alias("depth")) for k, rows in enumerate(reached, 1)])
    # a session has one row for each stage it reached; the first carries its referrer
    sessions = depths.groupBy("session_id").agg(F.max_by("referrer", -F.col("depth")).alias("referrer"), F.max("depth").alias("depth"))
    counts = sessions.groupBy("referrer").agg(*[F.count_if(F.col("depth") >= k).alias(stage) for k, stage in enumerate(stages, 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("sessions")) for stage in stages]))
    return counts.select("referrer", F.col(stages[0]).alias("first"), rows.alias("row")).select(
        "referrer", "row.stage", "row.sessions", F.try_divide("row.sessions", F.col("first").cast("double")).alias("conversion"))


def weekly_cohorts(fact_events: DataFrame) -> DataFrame:
    """Users of each starting week that are active again in later weeks; weeks begin on Monday.

    Events are reduced to one row per user and week first, so a user's group never exceeds the weeks of the calendar.
    """
    weeks = fact_events.select("user_id", F.to_date(F.date_trunc("week", "event_date")).alias("week")).distinct()
    start = F.min("week").over(Window.partitionBy("user_id"))
    active = weeks.withColumn("cohort_week", start).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("active_users"))
    # one row per pair of calendar weeks
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def last_visits(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """``orders`` (user_id, at, ...) with ``visit``, a struct with the referrer of the user's latest event at or before ``at``.

    ``visits`` hold user_id, event_id, at and referrer; of several events at one time the largest event_id counts.
    ``visit`` is null where the user had none. Rows are ordered within a user's day, and a day without an
    earlier event takes the last one of the days before, so that a very busy user is spread over many tasks.
    """
    event = F.struct("at", F.col("event_id").alias("id"))
    rows = visits.select("user_id", "at", event.alias("event"), F.struct("referrer").alias("visit")).unionByName(
        orders.select("user_id", "at", F.struct("*").alias("order")), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # an order follows the events of its own time
    so_far = Window.partitionBy("user_id", "day").orderBy("at", F.col("order").isNotNull(), "event.id").rowsBetween(Window.unboundedPreceding, 0)
    same_day = rows.withColumn("same_day", F.last("visit", ignorenulls=True).over(so_far)).where("order IS NOT NULL")
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_id", "day").agg(F.max_by("visit", "event").alias("latest"))
    days = days.select("user_id", "day", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    return same_day.join(days, ["user_id", "day"]).select("order.*", F.coalesce("same_day", "earlier").alias("visit"))


def revenue_by_traffic_source(fact_sales: DataFrame, staged_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, customers and revenue by the referrer of the visit that each customer made last before ordering."""
    sold = fact_sales.groupBy("order_id", "user_id").agg(F.sum("amount").alias("amount"))
    orders = sold.join(staged_orders.select("order_id", F.col("created_at").alias("at")), "order_id")
    credited = last_visits(orders, events.select("user_id", "event_id", F.col("timestamp").alias("at"), "referrer"))
    return credited.groupBy(F.col("visit").isNotNull().alias("visited"), F.col("visit.referrer").alias("referrer")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("customers"),
        F.sum("amount").cast("double").alias("revenue"))
