"""Accepted and rejected values at each rule boundary."""

import math

import pytest

from emporia.operators import validation as V
from tests import fixture as FX


def check(spark, collection, rows):
    f = FX.frames(spark, **{c: [] for c in ("users", "products", "orders", "events") if c != collection},
                  **{collection: rows})
    out = V.with_failures(f[collection], collection).select("_id", "failed_fields").collect()
    return {r["_id"]: list(r["failed_fields"]) for r in out}


def test_user_boundaries(spark):
    cases = [
        (dict(first_name="x" * 100), []), (dict(first_name=""), ["first_name"]),
        (dict(last_name="x" * 101), ["last_name"]), (dict(country="UK"), []), (dict(country="U"), ["country"]),
        (dict(age=18), []), (dict(age=120), []), (dict(age=17), ["age"]), (dict(age=121), ["age"]),
        (dict(lifetime_value=0.0), []), (dict(lifetime_value=-0.01), ["lifetime_value"]),
        (dict(lifetime_value=math.nan), ["lifetime_value"]),
        (dict(lifetime_value=100_000_000.0), ["lifetime_value"]),
        (dict(email=".@"), []), (dict(email="a@b"), ["email"]), (dict(email="a.b"), ["email"]),
        (dict(phone="+abcdef"), []), (dict(phone="+12345"), ["phone"]), (dict(phone="1234567"), ["phone"]),
        (dict(is_active=None), ["is_active"]), (dict(first_name="Zoë Łukasz"), []),
    ]
    rows = [FX.user(f"u{i}", kw.pop("age", 30), i, **kw) for i, (kw, _) in enumerate(cases)]
    got = check(spark, "users", rows)
    for r, (_, want) in zip(rows, cases):
        assert got[r["_id"]] == want, r


def test_product_boundaries(spark):
    cases = [("ZZZZZZZ9", 0.01, 0, 0.0, []), ("zzzzzzz9", 1.0, 0, 5.0, ["product_id"]),
             ("ZZZZZZZ", 1.0, 0, 1.0, ["product_id"]), ("ZZZZZZZ99", 1.0, 0, 1.0, ["product_id"]),
             ("ZZZZZZZ9\n", 1.0, 0, 1.0, ["product_id"]), ("AAAAAAA1", 100_000.0, 0, 1.0, []),
             ("AAAAAAA2", 0.0, 0, 1.0, ["price"]), ("AAAAAAA3", 100_000.01, 0, 1.0, ["price"]),
             ("AAAAAAA4", 1.0, -1, 1.0, ["stock"]), ("AAAAAAA5", 1.0, 0, -0.1, ["rating"]),
             ("AAAAAAA6", 1.0, 0, 5.1, ["rating"])]
    rows = []
    for i, (pid, price, stock, rating, _) in enumerate(cases):
        p = FX.product("X", "Books", price, i)
        p.update(product_id=f"PROD_{pid}", stock=stock, rating=rating)
        rows.append(p)
    got = check(spark, "products", rows)
    for r, case in zip(rows, cases):
        assert got[r["_id"]] == case[-1], r


def test_order_boundaries(spark):
    ok_items = [FX.item("A", 1, 10.0)]
    cases = [
        ("00000000000Z", ok_items, 10.01, []), ("0000000000Z", ok_items, 10.0, ["order_id"]),
        ("0000000000000Z", ok_items, 10.0, ["order_id"]),
        ("00000000000A", [FX.item("A", 1, 100.0)], 100.01, ["total_amount"]),
        ("00000000000B", [], 0.01, []), ("00000000000C", [], 0.0, ["total_amount"]),
        ("00000000000D", [FX.item("A", 100, 1.0)], 100.0, []),
        ("00000000000E", [FX.item("A", 101, 1.0)], 101.0, ["items"]),
        ("00000000000F", [FX.item("A", 0, 1.0)], 0.01, ["items"]),
        ("00000000000G", [dict(product_id="PROD_0000000A", quantity=1, price=0.0, total=0.0)], 0.01,
         ["items"]),
    ]
    rows = [FX.order(o, "u1", "2024-01-30", items, total, i) for i, (o, items, total, _) in enumerate(cases)]
    for r, (o, *_) in zip(rows, cases):
        r["order_id"] = "ORD_" + o
    rows[0]["status"] = "refunded"
    got = check(spark, "orders", rows)
    for r, case in zip(rows, cases):
        assert got[r["_id"]] == case[-1], r


@pytest.mark.parametrize("etype,device,want", [
    ("purchase", "tablet", []), ("purchase ", "mobile", ["event_type"]), ("View_Product", "mobile", ["event_type"]),
    ("view_product", "Mobile", ["device"]), ("click", "smart_tv", ["event_type", "device"]),
])
def test_event_boundaries(spark, etype, device, want):
    e = FX.event("x", "u1", "s", "2024-01-30", etype, 1)
    e["device"] = device
    assert check(spark, "events", [e])[e["_id"]] == want


def test_report_counts_add_up(spark):
    f = FX.frames(spark)
    rep = {r.collection: r for r in V.validation_report(f).collect()}
    assert (rep["users"].total, rep["users"].valid, rep["users"].invalid) == (5, 4, 1)
    assert rep["users"].invalid_by_field == {"age": 1}
    assert rep["orders"].invalid_by_field == {"total_amount": 1}
    assert rep["events"].invalid_by_field == {"event_type": 1}
    empty = V.validation_report(FX.frames(spark, users=[])).where("collection = 'users'").first()
    assert (empty.total, empty.valid, empty.invalid, empty.invalid_by_field) == (0, 0, 0, {})
