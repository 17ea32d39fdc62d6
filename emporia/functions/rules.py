"""Record contracts as named boolean Columns.

A rule is a field name and a Column that is true when the field passes. A rule
that evaluates to NULL counts as failed, so every check is wrapped in
``coalesce(..., false)``. Evaluation stays inside whole-stage codegen: no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the enumerated fields, exact text (case and blanks matter).
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled", "refunded"]
PAYMENT_METHODS = ["card", "paypal", "apple_pay", "google_pay", "crypto"]
EVENT_TYPES = ["view_product", "add_to_cart", "remove_from_cart", "start_checkout", "purchase"]
DEVICES = ["mobile", "desktop", "tablet"]

# Identifier patterns; \z anchors at the true end, so a trailing newline fails.
PRODUCT_ID_PATTERN = r"^PROD_[A-Z0-9]{8}\z"
ORDER_ID_PATTERN = r"^ORD_[A-Z0-9]{12}\z"

TOTAL_TOLERANCE = 0.01


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _len_between(name: str, lo: int, hi: int) -> Column:
    return F.char_length(F.col(name)).between(lo, hi)


def _not_null(*names: str) -> dict[str, Column]:
    return {n: F.col(n).isNotNull() for n in names}


def _money(c: Column, *, strict_low: bool = True) -> Column:
    low = c > 0 if strict_low else c >= 0
    # the value as stored: a sum just below the limit may round up to it
    return ~F.isnan(c) & low & c.try_cast("decimal(10,2)").isNotNull()


def user_rules() -> dict[str, Column]:
    r = _not_null("user_id", "registration_date", "is_active", "created_at")
    r["first_name"] = _len_between("first_name", 1, 100)
    r["last_name"] = _len_between("last_name", 1, 100)
    r["email"] = F.col("email").contains("@") & F.col("email").contains(".")
    r["phone"] = F.col("phone").startswith("+") & (F.char_length("phone") >= 7)
    r["country"] = F.char_length("country") >= 2
    r["age"] = F.col("age").between(18, 120)
    r["lifetime_value"] = _money(F.col("lifetime_value"), strict_low=False)
    return r


def product_rules() -> dict[str, Column]:
    r = _not_null("category", "created_at")
    r["product_id"] = F.col("product_id").rlike(PRODUCT_ID_PATTERN)
    r["name"] = _len_between("name", 1, 255)
    r["price"] = ~F.isnan("price") & (F.col("price") > 0) & (F.col("price") <= 100_000)
    r["stock"] = F.col("stock") >= 0
    r["rating"] = ~F.isnan("rating") & F.col("rating").between(0, 5)
    return r


def item_ok(x: Column) -> Column:
    """One order item: known product, quantity 1-100, positive price and total."""
    return _ok(
        x["product_id"].isNotNull()
        & x["quantity"].between(1, 100)
        & _money(x["price"])
        & _money(x["total"])
    )


def item_total_sum(items: Column) -> Column:
    """Sum of item totals in list order, in doubles; an empty list sums to 0."""
    return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + x["total"])


def order_rules() -> dict[str, Column]:
    r = _not_null("user_id", "status", "payment_method", "created_at")
    r["order_id"] = F.col("order_id").rlike(ORDER_ID_PATTERN)
    r["items"] = F.col("items").isNotNull() & F.forall("items", item_ok)
    total = F.col("total_amount")
    r["total_amount"] = _money(total) & (F.abs(total - item_total_sum(F.col("items"))) <= TOTAL_TOLERANCE)
    r["status"] = F.col("status").isin(ORDER_STATUSES)
    r["payment_method"] = F.col("payment_method").isin(PAYMENT_METHODS)
    return r


def event_rules() -> dict[str, Column]:
    r = _not_null("event_id", "user_id", "session_id", "timestamp", "page", "browser")
    r["event_type"] = F.col("event_type").isin(EVENT_TYPES)
    r["device"] = F.col("device").isin(DEVICES)
    return r


RULES = {"users": user_rules, "products": product_rules, "orders": order_rules, "events": event_rules}

# Field order used when listing failures, which is the column order of each collection.
FIELD_ORDER = {
    "users": ["user_id", "first_name", "last_name", "email", "phone", "country", "age",
              "registration_date", "is_active", "lifetime_value", "created_at"],
    "products": ["product_id", "name", "category", "price", "stock", "rating", "created_at"],
    "orders": ["order_id", "user_id", "items", "total_amount", "status", "payment_method", "created_at"],
    "events": ["event_id", "user_id", "event_type", "session_id", "timestamp", "page", "device",
               "browser", "referrer"],
}


def failed_fields(collection: str, rules: dict[str, Column] | None = None) -> Column:
    """Array of the names of the fields whose rule fails, in column order."""
    rules = rules if rules is not None else RULES[collection]()
    names = [f for f in FIELD_ORDER[collection] if f in rules]
    return F.array_compact(F.array(*[F.when(~_ok(rules[f]), F.lit(f)) for f in names]))


def all_pass(collection: str, rules: dict[str, Column] | None = None) -> Column:
    """True when every rule of the collection passes."""
    rules = rules if rules is not None else RULES[collection]()
    out = F.lit(True)
    for c in rules.values():
        out = out & _ok(c)
    return out
