"""The five marts, the dashboard measures and the new-user count.

Every mart is a pure function of the star schema and a run date. Money is summed
as decimal, which is exact, and converted to double last; means divide the exact
sum by the row count, as ``avg`` on decimal(10,2) keeps only six places. Filters on
the sale or event date are also applied to the ``date_sk`` partition column, so
fact scans read only the partitions of the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.calendar import arrival_ts, date_sk
from emporia.functions.ids import pack, packed, unpacked

WINDOW_DAYS = 30  # "last 30 days" covers run_date - 30 .. run_date and any later date
TOP_K = 20
WEEK_DAYS = 7


def window_start(run_date: dt.date, days: int = WINDOW_DAYS) -> dt.date:
    return run_date - dt.timedelta(days=days)


def _since(fact: DataFrame, date_col: str, start: dt.date) -> DataFrame:
    """Rows dated on or after ``start``; the same bound on date_sk prunes partitions."""
    return fact.where((F.col("date_sk") >= date_sk(F.lit(start))) & (F.col(date_col) >= F.lit(start)))


def _money(c: str) -> Column:
    return F.sum(c).cast("double")


def _mean(c: str) -> Column:
    return (F.sum(c).cast("double") / F.count(c)).cast("double")


def daily_sales(fact_sales: DataFrame, run_date: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Revenue, distinct orders and customers and the mean line amount per sale date."""
    f = _since(fact_sales, "sale_date", window_start(run_date, days))
    return f.groupBy("sale_date").agg(
        _money("amount").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_customers"),
        _mean("amount").alias("avg_order_value"))


def category_performance(fact_sales: DataFrame, dim_products: DataFrame, run_date: dt.date,
                         days: int = WINDOW_DAYS) -> DataFrame:
    """Units, revenue, mean current list price and distinct orders per category."""
    f = _since(fact_sales, "sale_date", window_start(run_date, days))
    j = f.select("order_id", "product_id", "quantity", "amount").join(
        dim_products.select("product_id", "category", "price"), "product_id")
    return j.groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        _money("amount").alias("total_revenue"),
        _mean("price").alias("avg_price"),
        F.count_distinct("order_id").alias("total_orders"))


def user_behavior(fact_events: DataFrame, fact_sales: DataFrame, run_date: dt.date) -> DataFrame:
    """All-time activity and spend per user, from either fact.

    Each fact is reduced to one row per user before the full outer join, so the
    join never fans out. The event fact holds each event once, so events are counted
    per session first and only sessions are shuffled. Users without events get run_date
    as both active dates.
    """
    sessions = fact_events.groupBy(pack("user_id"), pack("session_id")).agg(
        F.count("event_id").alias("events"), F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    ev = sessions.groupBy("user_id").agg(
        F.sum("events").alias("total_events"),
        F.count("session_id").alias("total_sessions"),
        F.min("first").alias("first_active_date"),
        F.max("last").alias("last_active_date"))
    sa = packed(fact_sales.select("user_id", "order_id", "amount")).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"), F.sum("amount").alias("_spent"))
    j = ev.join(sa, "user_id", "full")
    zero = F.lit(0).cast("bigint")
    return unpacked(j).select(
        "user_id",
        F.coalesce("total_events", zero).alias("total_events"),
        F.coalesce("total_sessions", zero).alias("total_sessions"),
        F.coalesce("total_orders", zero).alias("total_orders"),
        F.coalesce(F.col("_spent").cast("double"), F.lit(0.0)).alias("total_spent"),
        F.coalesce("first_active_date", F.lit(run_date)).alias("first_active_date"),
        F.coalesce("last_active_date", F.lit(run_date)).alias("last_active_date"))


def top_products(fact_sales: DataFrame, dim_products: DataFrame, run_date: dt.date, k: int = TOP_K,
                 days: int = WINDOW_DAYS) -> DataFrame:
    """The k products with most revenue, ties broken by product_id, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k rows),
    so only k rows per task reach the final ranking.
    """
    f = _since(fact_sales, "sale_date", window_start(run_date, days))
    per = f.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("amount").alias("_revenue"))
    top = per.orderBy(F.desc("_revenue"), F.asc("product_id")).limit(k)
    named = top.join(dim_products.select("product_id", F.col("name").alias("product_name"), "category"),
                     "product_id", "left")
    w = Window.orderBy(F.desc("_revenue"), F.asc("product_id"))
    return named.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "product_id", "product_name", "category",
        "total_quantity_sold", F.col("_revenue").cast("double").alias("total_revenue"))


def user_days(fact_events: DataFrame, start: dt.date) -> DataFrame:
    """Distinct (user_id, event_date) pairs from ``start`` on; the ids are packed."""
    return _since(fact_events, "event_date", start).select(pack("user_id"), "event_date").distinct()


def active_users(fact_events: DataFrame, run_date: dt.date, days: int = WINDOW_DAYS,
                 week: int = WEEK_DAYS) -> DataFrame:
    """DAU and WAU per event date in the window.

    WAU of a date counts distinct users active on that date or the week - 1 dates
    before it. Each distinct user-day stands for its user on the dates of the following
    week up to the user's next day, so every date has a user once and dates are counted
    without comparing users again.
    """
    start = window_start(run_date, days)
    ud = user_days(fact_events, start - dt.timedelta(days=week - 1))
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    until = F.least(F.date_add("event_date", week - 1), F.date_sub("following", 1))
    spread = ud.withColumn("following", following).select("event_date", F.explode(F.sequence("event_date", until)).alias("date"))
    counts = spread.where(F.col("date") >= F.lit(start)).groupBy("date").agg(
        F.count_if(F.col("date") == F.col("event_date")).alias("dau"), F.count("*").alias("wau"))
    return counts.where("dau > 0").select(
        "date", F.col("dau").cast("bigint").alias("dau"), F.col("wau").cast("bigint").alias("wau"),
        (F.col("dau") / F.col("wau")).cast("double").alias("dau_wau_ratio"))


def first_valid_dates(valid_users: DataFrame) -> DataFrame:
    """Each user's first arrival date over its valid rows (UTC date of the _id second)."""
    return valid_users.groupBy("user_id").agg(F.min("_id").alias("_first")).select(
        "user_id", F.to_date(arrival_ts("_first")).alias("date"))


def new_users_by_date(staged_users: DataFrame, run_date: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """Users counted on the date their earliest valid row arrived, from ``run_date - days`` on."""
    firsts = staged_users.select("user_id", F.to_date("first_arrival_at").alias("date"))
    return (firsts.where(F.col("date") >= F.lit(window_start(run_date, days)))
            .groupBy("date").agg(F.count("*").cast("bigint").alias("new_users")))


def daily_active_users(fact_events: DataFrame, staged_users: DataFrame, run_date: dt.date,
                       days: int = WINDOW_DAYS) -> DataFrame:
    """Active-user mart: DAU, WAU, their ratio and new users per active date."""
    act = active_users(fact_events, run_date, days)
    new = new_users_by_date(staged_users, run_date, days)
    return act.join(new, "date", "left").select(
        "date", "dau", "wau", "dau_wau_ratio",
        F.coalesce("new_users", F.lit(0).cast("bigint")).alias("new_users"))


#: The dashboard figures: the mart each one reads and its aggregate.
MEASURES = {
    "total_revenue": ("daily", lambda: F.sum("total_revenue").cast("double")),
    "total_orders": ("daily", lambda: F.sum("total_orders").cast("bigint")),
    "avg_order_value": ("daily", lambda: F.avg("avg_order_value").cast("double")),
    "dau": ("active", lambda: F.sum("dau").cast("bigint")),
    "retention": ("active", lambda: (F.avg("dau_wau_ratio") * 100).cast("double")),
    "avg_ltv": ("behavior", lambda: F.avg("total_spent").cast("double")),
}


def measure(mart: DataFrame, names: list[str], by: dict[str, Column] | None = None, where: Column | None = None) -> DataFrame:
    """Some figures of one mart, over its rows that pass ``where`` and for each value of the ``by`` columns."""
    rows = mart if where is None else mart.where(where)
    return rows.groupBy(*[c.alias(n) for n, c in (by or {}).items()]).agg(*[MEASURES[n][1]().alias(n) for n in names])


def dashboard_measures(daily: DataFrame, active: DataFrame, behavior: DataFrame,
                       by: dict[str, tuple[Column, Column, Column]] | None = None) -> DataFrame:
    """The six dashboard figures, as one row or for each value of the ``by`` columns; a figure over no rows is null.

    ``by`` gives each grouping column as an expression over daily sales, active users and user behaviour. Each mart is
    reduced by itself and the partial rows are stacked, so the result needs no join.
    """
    stacked = None
    for k, (name, mart) in enumerate({"daily": daily, "active": active, "behavior": behavior}.items()):
        names = [n for n, (source, _) in MEASURES.items() if source == name]
        part = measure(mart, names, {n: columns[k] for n, columns in (by or {}).items()})
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(*(by or {})).agg(*[F.max(n).alias(n) for n in MEASURES])


def week_of(date_col: str) -> Column:
    """The Monday of a date's week."""
    return F.to_date(F.date_trunc("week", date_col))


def dashboard_measures_by_week(daily: DataFrame, active: DataFrame, behavior: DataFrame) -> DataFrame:
    """The dashboard figures per calendar week; users count in the week they were last active."""
    return dashboard_measures(daily, active, behavior, {
        "week_start": (week_of("sale_date"), week_of("date"), week_of("last_active_date"))})


SKETCH_LG_K = 12  # HyperLogLog with 2^12 registers: about 1.6% relative standard error


def approx_active_users(fact_events: DataFrame, run_date: dt.date, days: int = WINDOW_DAYS,
                        week: int = WEEK_DAYS, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """DAU and WAU estimates per event date from HyperLogLog sketches.

    Each date keeps one fixed-size sketch of its users; a week's estimate unions
    the seven daily sketches, so memory per date does not grow with the number of
    users and the only fan-out is seven sketches per date.
    """
    start = window_start(run_date, days)
    ev = _since(fact_events, "event_date", start - dt.timedelta(days=week - 1))
    daily = ev.groupBy("event_date").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    dau = daily.where(F.col("event_date") >= F.lit(start)).select(
        F.col("event_date").alias("date"), F.hll_sketch_estimate("sk").cast("double").alias("dau_estimate"))
    spread = daily.select("sk", F.explode(F.sequence("event_date", F.date_add("event_date", week - 1))).alias("date"))
    wau = spread.groupBy("date").agg(F.hll_union_agg("sk").alias("wk")).select(
        "date", F.hll_sketch_estimate("wk").cast("double").alias("wau_estimate"))
    return dau.join(wau, "date").select("date", "dau_estimate", "wau_estimate")
