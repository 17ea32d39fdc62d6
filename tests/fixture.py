"""A small hand-computed shop: five users, three products, six orders, six events.

All names, ids and contact details are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from emporia import schemas

UTC = dt.timezone.utc
RUN_DATE = dt.date(2024, 1, 30)
RUN_TS = dt.datetime(2024, 1, 31, tzinfo=UTC)


def oid(n: int, when: dt.datetime) -> str:
    """A document id whose first 8 hex digits are the arrival second."""
    return f"{int(when.timestamp()):08x}{n:016x}"


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


ARRIVAL = ts("2024-01-30", 13)


def user(uid, age, n, arrival=ARRIVAL, **kw):
    row = dict(user_id=uid, first_name="Ann", last_name="Lee", email=f"{uid}@example.com",
               phone="+100000000", country="UK", age=age, registration_date=ts("2023-06-01"),
               is_active=True, lifetime_value=10.0, created_at=arrival, _id=oid(n, arrival))
    row.update(kw)
    return row


def product(pid, category, price, n, arrival=ARRIVAL):
    return dict(product_id=f"PROD_{pid:0>8}", name=f"{category} item", category=category, price=price,
                stock=5, rating=4.0, created_at=arrival, _id=oid(100 + n, arrival))


def item(pid, qty, price):
    return dict(product_id=f"PROD_{pid:0>8}", quantity=qty, price=price, total=round(qty * price, 2))


def order(o, uid, day, items, total, n, status="delivered", arrival=ARRIVAL):
    return dict(order_id=f"ORD_{o:0>12}", user_id=uid, items=items, total_amount=total, status=status,
                payment_method="card", created_at=ts(day), _id=oid(200 + n, arrival))


def event(eid, uid, session, day, etype, n, arrival=ARRIVAL):
    return dict(event_id=eid, user_id=uid, event_type=etype, session_id=session, timestamp=ts(day),
                page="/", device="mobile", browser="Chrome", referrer=None, _id=oid(300 + n, arrival))


USERS = [user("u1", 24, 1), user("u2", 25, 2), user("u3", 50, 3), user("u4", 17, 4), user("u5", 35, 5)]
PRODUCTS = [product("A", "Books", 49.99, 1), product("B", "Books", 50.00, 2), product("C", "Toys", 200.00, 3)]
ORDERS = [
    order("O1", "u1", "2024-01-30", [item("A", 1, 49.99), item("B", 2, 50.0)], 149.99, 1),
    order("O2", "u2", "2024-01-30", [item("C", 1, 200.0), item("C", 3, 200.0)], 800.0, 2, status="cancelled"),
    order("O3", "u1", "2023-12-31", [item("B", 1, 50.0)], 50.0, 3),
    order("O4", "u1", "2023-12-30", [item("A", 2, 49.99)], 99.98, 4),
    order("O5", "u4", "2024-01-30", [item("A", 1, 49.99)], 49.99, 5),
    order("O6", "u2", "2024-01-30", [item("B", 1, 50.0)], 50.02, 6),
]
EVENTS = [
    event("e1", "u1", "s1", "2024-01-29", "view_product", 1),
    event("e2", "u1", "s1", "2024-01-30", "add_to_cart", 2),
    event("e2", "u1", "s9", "2024-01-30", "purchase", 3),
    event("e3", "u3", "s2", "2024-01-24", "view_product", 4),
    event("e4", "u3", "s3", "2024-01-23", "view_product", 5),
    event("e5", "u1", "s1", "2024-01-30", "click", 6),
]


def frames(spark, users=USERS, products=PRODUCTS, orders=ORDERS, events=EVENTS):
    def df(rows, schema):
        names = schema.fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
    return {"users": df(users, schemas.USERS), "products": df(products, schemas.PRODUCTS),
            "orders": df(orders, schemas.ORDERS), "events": df(events, schemas.EVENTS)}
