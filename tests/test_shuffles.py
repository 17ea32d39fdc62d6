"""What loads shuffle and write: whole rows only where they must meet, and results that do not depend on it."""

import re

from emporia.functions.ids import pack, unpack
from emporia.operators import facts, merge
from emporia.operators import marts as M
from emporia.plans.ingest import ingest
from emporia.plans.replay import DailyRuns, replay
from emporia.plans.warehouse import Warehouse
from tests import fixture as X
from tests.test_plans import plan


def test_only_events_with_repeated_ids_are_shuffled(spark):
    events = X.frames(spark)["events"]
    p = plan(merge.new_events(events, X.RUN_TS))
    whole = p[re.search(r"Exchange hashpartitioning\(event_id#", p).start():]
    assert "getbit" in whole or "bit_get" in whole
    found = {r["event_id"]: r["session_id"] for r in merge.new_events(events, X.RUN_TS).collect()}
    assert found == {"e1": "s1", "e2": "s1", "e3": "s2", "e4": "s3", "e5": "s1"}


def test_rows_with_absent_keys(spark):
    rows = spark.createDataFrame([(k, str(k)) for k in (1, 2, 2, 3, 4)], "key int, text string")
    known = spark.createDataFrame([(2, "x"), (4, "y"), (4, "z"), (9, "w")], "key int, other string")
    left = merge.absent_rows(rows, known, ["key"], lambda df: df)
    assert sorted(map(tuple, left.collect())) == [(1, "1"), (3, "3")]


def test_user_keys_follow_the_current_version(spark):
    events = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "user_id string")
    versions = spark.createDataFrame([("a", 1, True), ("b", 1, False), ("b", 2, True)], "user_id string, version int, is_current boolean")
    users = versions.withColumn("user_sk", facts.surrogate_key("user_id", "version"))
    keys = {(r["user_id"], r["version"]): r["user_sk"] for r in users.collect()}
    found = sorted((r["user_id"], r["user_sk"]) for r in facts.with_user_keys(events, users, lambda df: df).collect())
    assert found == [("a", keys["a", 1]), ("a", keys["a", 1]), ("b", keys["b", 2]), ("c", None)]


def test_events_are_counted_per_session_without_copies(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    ingest(wh, X.frames(spark), X.RUN_TS, X.RUN_DATE)
    behavior = M.user_behavior(wh.read("dds_fact_events"), wh.read("dds_fact_sales"), X.RUN_DATE)
    assert "Expand" not in plan(behavior)
    assert {r["user_id"]: (r["total_events"], r["total_sessions"]) for r in behavior.collect()}["u1"] == (2, 1)
    assert all(f.endswith(".zstd.parquet") for f in wh.read("stg_shop_events").inputFiles())


def test_a_replay_finds_rejected_rows_without_a_join(spark):
    assert "Join" not in plan(replay(spark, X.frames(spark), DailyRuns())["quarantine"])


def test_packed_ids_are_short_and_come_back_unchanged(spark):
    uuid = "0b54a9c8-1f0e-4c63-9a51-7c2d3e4f5a6b"
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "0123456789abcdef", "u1", "", "\u00e9", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pack("id").alias("packed"))
    found = rows.select("id", "packed", unpack("packed").alias("back")).collect()
    assert all(r["back"] == r["id"] for r in found)
    assert [r["id"] for r in found if r["packed"] is not None and len(r["packed"]) == 16] == [uuid]


def test_first_rows_leave_out_known_keys(spark):
    rows = spark.createDataFrame([("a", 2), ("a", 1), ("b", 1), ("c", 5), ("d", 3), ("d", 4)], "key string, at int")
    known = spark.createDataFrame([("b",), ("d",), ("x",), ("x",)], "key string")
    assert sorted(map(tuple, merge.first_rows(rows, "key", ["at"], known).collect())) == [("a", 1), ("c", 5)]


def test_only_waiting_rows_and_released_ones_go_to_the_waiting_lists(spark, tmp_path):
    wh, frames = Warehouse(spark, str(tmp_path)), X.frames(spark)
    nothing = {c: df.limit(0) for c, df in frames.items()}
    ingest(wh, nothing, X.RUN_TS, X.RUN_DATE)
    ingest(wh, frames, X.RUN_TS, X.RUN_DATE)
    assert wh.read("dds_fact_events").count() > 0 and wh.read("dds_fact_sales").count() > 0
    for table in ("waiting_events", "waiting_sales"):
        assert wh.changes(table, 2).where("NOT waiting").count() == 0


def test_weekly_users_are_counted_without_copies_of_their_days(spark):
    days = spark.sql("SELECT user_id, DATE(day) AS event_date, INT(date_format(DATE(day), 'yyyyMMdd')) AS date_sk FROM VALUES "
                     "('a', '2026-12-02'), ('a', '2026-12-05'), ('a', '2026-12-05'), ('b', '2026-12-05'), ('b', '2026-12-11'), ('c', '2026-11-28') AS t(user_id, day)")
    active = M.active_users(days, X.dt.date(2026, 12, 31))
    assert "Join" not in plan(active)
    found = {str(r["date"]): (r["dau"], r["wau"]) for r in active.collect()}
    assert found == {"2026-12-02": (1, 2), "2026-12-05": (2, 2), "2026-12-11": (1, 2)}
