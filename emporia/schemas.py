"""Fixed schemas of the source collections, staging tables, star schema and marts.

Every reader passes one of these explicitly, so a scan never infers types and a
drifting feed fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# ---------------------------------------------------------------- sources
USERS = _schema(
    ("user_id", S, True), ("first_name", S, True), ("last_name", S, True),
    ("email", S, True), ("phone", S, True), ("country", S, True), ("age", I, True),
    ("registration_date", TS, True), ("is_active", B, True),
    ("lifetime_value", D, True), ("created_at", TS, True), ("_id", S, True),
)

PRODUCTS = _schema(
    ("product_id", S, True), ("name", S, True), ("category", S, True),
    ("price", D, True), ("stock", I, True), ("rating", D, True),
    ("created_at", TS, True), ("_id", S, True),
)

ITEM = _schema(("product_id", S, True), ("quantity", I, True), ("price", D, True), ("total", D, True))

ORDERS = _schema(
    ("order_id", S, True), ("user_id", S, True), ("items", T.ArrayType(ITEM, True), True),
    ("total_amount", D, True), ("status", S, True), ("payment_method", S, True),
    ("created_at", TS, True), ("_id", S, True),
)

EVENTS = _schema(
    ("event_id", S, True), ("user_id", S, True), ("event_type", S, True),
    ("session_id", S, True), ("timestamp", TS, True), ("page", S, True),
    ("device", S, True), ("browser", S, True), ("referrer", S, True), ("_id", S, True),
)

DOCUMENTS = _schema(("_id", S, True), ("collection", S, True), ("received_at", TS, True), ("body", S, True))

SOURCES = {"users": USERS, "products": PRODUCTS, "orders": ORDERS, "events": EVENTS}

# Business key and business-time column of each collection.
KEYS = {"users": "user_id", "products": "product_id", "orders": "order_id", "events": "event_id"}
BUSINESS_TIME = {"users": "created_at", "products": "created_at", "orders": "created_at", "events": "timestamp"}

# ---------------------------------------------------------------- staging
STG_USERS = _schema(
    ("user_id", S, False), ("first_name", S, False), ("last_name", S, False),
    ("email", S, False), ("phone", S, False), ("country", S, False), ("age", I, False),
    ("registration_date", TS, False), ("is_active", B, False),
    ("lifetime_value", MONEY, False), ("created_at", TS, False), ("first_arrival_at", TS, False),
    ("loaded_at", TS, False),
)
STG_PRODUCTS = _schema(
    ("product_id", S, False), ("name", S, False), ("category", S, False),
    ("price", MONEY, False), ("stock", I, False), ("rating", RATING, False),
    ("created_at", TS, False), ("loaded_at", TS, False),
)
STG_ORDERS = _schema(
    ("order_id", S, False), ("user_id", S, False), ("total_amount", MONEY, False),
    ("status", S, False), ("payment_method", S, False), ("created_at", TS, False),
    ("loaded_at", TS, False),
)
STG_ORDER_ITEMS = _schema(
    ("order_id", S, False), ("product_id", S, False), ("quantity", I, False),
    ("price", MONEY, False), ("total", MONEY, False), ("loaded_at", TS, False),
)
STG_EVENTS = _schema(
    ("event_id", S, False), ("user_id", S, False), ("event_type", S, False),
    ("session_id", S, False), ("timestamp", TS, False), ("page", S, False),
    ("device", S, False), ("browser", S, False), ("referrer", S, True), ("loaded_at", TS, False),
)

# ---------------------------------------------------------------- star schema
DIM_DATE = _schema(
    ("date_sk", I, False), ("date", DT, False), ("year", I, False), ("quarter", I, False),
    ("month", I, False), ("month_name", S, False), ("day", I, False),
    ("day_of_week", I, False), ("day_name", S, False), ("week_of_year", I, False),
    ("is_weekend", B, False),
)
DIM_USERS = _schema(
    ("user_sk", L, False), ("user_id", S, False), ("version", I, False),
    ("first_name", S, False), ("last_name", S, False), ("email", S, False),
    ("phone", S, False), ("country", S, False), ("age", I, False), ("age_group", S, False),
    ("lifetime_value", MONEY, False), ("valid_from", DT, False), ("valid_to", DT, True),
    ("is_current", B, True),
)
DIM_PRODUCTS = _schema(
    ("product_sk", L, False), ("product_id", S, False), ("name", S, False),
    ("category", S, False), ("price", MONEY, False), ("price_category", S, False),
)
FACT_SALES = _schema(
    ("sale_sk", L, False), ("user_sk", L, False), ("product_sk", L, False),
    ("order_id", S, False), ("product_id", S, False), ("user_id", S, False),
    ("sale_date", DT, False), ("quantity", I, False), ("amount", MONEY, False),
    ("load_date", DT, False), ("loaded_at", TS, False), ("date_sk", I, False),
)
FACT_EVENTS = _schema(
    ("event_sk", L, False), ("user_sk", L, False), ("event_id", S, False),
    ("user_id", S, False), ("event_date", DT, False), ("event_type", S, False),
    ("session_id", S, False), ("page", S, False), ("device", S, False),
    ("browser", S, False), ("referrer", S, True), ("load_date", DT, False),
    ("loaded_at", TS, False), ("date_sk", I, False),
)
QUARANTINE = _schema(
    ("collection", S, False), ("_id", S, False), ("entity_key", S, True),
    ("failed_fields", T.ArrayType(S, True), False), ("loaded_at", TS, False),
)

# ---------------------------------------------------------------- marts
DM_DAILY_SALES = _schema(
    ("sale_date", DT, False), ("total_revenue", D, False), ("total_orders", L, False),
    ("unique_customers", L, False), ("avg_order_value", D, False),
    ("refreshed_on", DT, False), ("loaded_at", TS, False),
)
DM_CATEGORY_PERFORMANCE = _schema(
    ("category", S, False), ("total_units_sold", L, False), ("total_revenue", D, False),
    ("avg_price", D, False), ("total_orders", L, False), ("refreshed_on", DT, False),
    ("loaded_at", TS, False),
)
DM_USER_BEHAVIOR = _schema(
    ("user_id", S, False), ("total_events", L, False), ("total_sessions", L, False),
    ("total_orders", L, False), ("total_spent", D, False), ("first_active_date", DT, False),
    ("last_active_date", DT, False), ("refreshed_on", DT, False), ("loaded_at", TS, False),
)
DM_TOP_PRODUCTS = _schema(
    ("rank", L, False), ("product_id", S, False), ("product_name", S, False),
    ("category", S, False), ("total_quantity_sold", L, False), ("total_revenue", D, False),
    ("refreshed_on", DT, False), ("loaded_at", TS, False),
)
DM_DAILY_ACTIVE_USERS = _schema(
    ("date", DT, False), ("dau", L, False), ("wau", L, False), ("dau_wau_ratio", D, False),
    ("new_users", L, False), ("refreshed_on", DT, False), ("loaded_at", TS, False),
)

# Table name -> (schema, key columns, partition column or None)
STAGING_TABLES = {
    "stg_shop_users": (STG_USERS, ["user_id"], None),
    "stg_shop_products": (STG_PRODUCTS, ["product_id"], None),
    "stg_shop_orders": (STG_ORDERS, ["order_id"], None),
    "stg_shop_order_items": (STG_ORDER_ITEMS, ["order_id", "product_id"], None),
    "stg_shop_events": (STG_EVENTS, ["event_id"], None),
}
STAR_TABLES = {
    "dds_dim_date": (DIM_DATE, ["date_sk"], None),
    "dds_dim_users": (DIM_USERS, ["user_sk"], None),
    "dds_dim_products": (DIM_PRODUCTS, ["product_sk"], None),
    "dds_fact_sales": (FACT_SALES, ["order_id", "product_id"], "date_sk"),
    "dds_fact_events": (FACT_EVENTS, ["event_id"], "date_sk"),
}
# Rows that wait for a user, product or calendar day before they enter a fact; released ones stay with waiting = false.
WAITING_TABLES = {
    "waiting_sales": (_schema(("order_id", S, False), ("product_id", S, False), ("user_id", S, False),
                              ("sale_date", DT, False), ("waiting", B, False)), ["order_id", "product_id"], None),
    "waiting_events": (_schema(("event_id", S, False), ("user_id", S, False), ("event_date", DT, False),
                               ("waiting", B, False)), ["event_id"], None),
}
# Ids that are UUIDs as a rule.
UUID_COLUMNS = {"event_id", "user_id", "session_id"}
# Tables to which runs append changed rows; the newest row of each key counts.
CHANGING_TABLES = {"stg_shop_users", "stg_shop_products", "stg_shop_orders", "stg_shop_order_items", "dds_dim_users",
                   "dds_dim_products", *WAITING_TABLES}
QUARANTINE_TABLES = {"quarantine": (QUARANTINE, ["collection", "_id"], None)}
MART_TABLES = {
    "dm_daily_sales": (DM_DAILY_SALES, ["sale_date"], None),
    "dm_category_performance": (DM_CATEGORY_PERFORMANCE, ["category"], None),
    "dm_user_behavior": (DM_USER_BEHAVIOR, ["user_id"], None),
    "dm_top_products": (DM_TOP_PRODUCTS, ["rank"], None),
    "dm_daily_active_users": (DM_DAILY_ACTIVE_USERS, ["date"], None),
}
ALL_TABLES = {**STAGING_TABLES, **STAR_TABLES, **QUARANTINE_TABLES, **MART_TABLES}
# Tables of the event dedup within a watermark, in a warehouse of their own.
EVENT_STREAM_TABLES = {
    "events": (EVENTS, ["event_id"], None),
    "late_events": (T.StructType([*EVENTS.fields, T.StructField("batch_id", T.LongType(), True)]), ["_id"], None),
    "recent_events": (_schema(("event_id", S, True), ("arrived", TS, True)), ["event_id"], None),
}
# The raw collections as the library stores them to append documents of the JSON feed.
COLLECTION_TABLES = {c: (T.StructType([*schema.fields, T.StructField("from_feed", B, True)]), ["_id"], None)
                     for c, schema in SOURCES.items()}
# Every correction of a loaded sales line.
CORRECTION_TABLES = {
    "sales_corrections": (_schema(
        ("order_id", S, False), ("product_id", S, False), ("sale_date", DT, False), ("loaded_quantity", I, False),
        ("loaded_amount", MONEY, False), ("corrected_quantity", I, False), ("corrected_amount", MONEY, False),
        ("corrected_at", TS, False)), ["order_id", "product_id"], None),
}
INGEST_TABLES = [*STAGING_TABLES, *STAR_TABLES, *QUARANTINE_TABLES]
