"""Upkeep of the event store: late rows, erasure and merging of files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators.events import EVENT_COLUMNS
from tickwise.plans.event_store import EventStore, LATE
from tickwise.plans.partitions import ReplaceablePartitions
from tickwise.session import new_work_dir
from tickwise.sources.inventory import list_files

NOON = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)


def _events(spark, *rows):
    """Made-up events from ``(event_id, anon_id, user_id, day, hours of delay)``."""
    schema = spark.createDataFrame([], LATE).drop("received_date").schema
    records = []
    for event_id, anon_id, user_id, day, delay in rows:
        occurred = NOON + dt.timedelta(days=day)
        values = {"event_id": event_id, "anon_id": anon_id, "user_id": user_id,
                  "event_type": "page_view", "occurred_at": occurred,
                  "received_at": occurred + dt.timedelta(hours=delay), "ip": "192.0.2.1"}
        records.append(tuple(values.get(field.name) for field in schema))
    return spark.createDataFrame(records, schema).select(*EVENT_COLUMNS)


def _files(spark, table):
    return {(r.object_key, r.last_modified) for r in list_files(spark, table.path).collect()}


def _day(files, day):
    return {f for f in files if f"event_date=2025-06-0{day}/" in f[0]}


@pytest.fixture
def received(spark):
    return _events(spark, ("a", "c1", 1, 0, 0), ("b", "c1", None, 1, 0), ("c", "c2", 2, 1, 0),
                   ("d", None, None, 2, 0), ("a", "c1", 1, 0, 9), ("e", "c3", 3, 2, 8),
                   ("e", "c3", 3, 2, 7), ("f", "c4", 1, 2, 7))


@pytest.fixture
def store(spark, received):
    filled = EventStore(spark, new_work_dir(spark, "event-store-test"))
    filled.load(received)
    return filled


def test_late_rows_join_their_days_once(spark, store):
    before = _files(spark, store.days)
    for _ in range(2):
        store.merge_late()
        rows = {r.event_id: r for r in store.events().collect()}
        assert {k: r.merged_late for k, r in rows.items()} == {
            "a": False, "b": False, "c": False, "d": False, "e": True, "f": True}
        assert store.events().count() == 6 and store.late.read().isEmpty()
    assert rows["e"].received_at.hour == (NOON.hour + 7) % 24 and len(rows["e"].ip_hash) == 64
    after = _files(spark, store.days)
    assert _day(before, 1) == _day(after, 1) and _day(before, 2) == _day(after, 2)


def test_erasure_follows_cookies_and_survives_a_stop(spark, store, received, monkeypatch):
    users = spark.createDataFrame([(1,)], "user_id BIGINT")
    before = _files(spark, store.days)
    apply = ReplaceablePartitions._apply

    def stop_at_events(self, values):
        if self is store.days:
            raise RuntimeError("stopped")
        apply(self, values)

    with monkeypatch.context() as patched:
        patched.setattr(ReplaceablePartitions, "_apply", stop_at_events)
        with pytest.raises(RuntimeError, match="stopped"):
            store.erase_users(users, received, "r1")
    store.erase_users(users, received, "r1")
    # b is user 1's cookie while logged out; d has neither user nor cookie
    assert {r.event_id for r in store.events().collect()} == {"c", "d"}
    assert {r.event_id for r in store.late.read().collect()} == {"e"}
    assert _day(before, 3) == _day(_files(spark, store.days), 3)
    log = spark.read.parquet(f"{store.location}/erasures").where("source = 'stored'").collect()
    assert {(r.event_date.day, r.events) for r in log} == {(1, 1), (2, 1)}


def test_files_of_a_day_are_merged_without_loss_after_a_stop(spark, store, monkeypatch):
    more = store.events().where("event_id = 'c'")
    for _ in range(2):  # repeated values stay repeated
        store.add_events(more)
    expected = sorted(r.event_id for r in store.events().collect())

    def stop(self, values):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ReplaceablePartitions, "_apply", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.compact()
    assert sorted(r.event_id for r in store.events().collect()) == expected
    store.compact()
    assert {r.files for r in store.files().collect()} == {1}
    assert sorted(r.event_id for r in store.events().collect()) == expected
    merged = _files(spark, store.days)
    assert store.compact() == [] and _files(spark, store.days) == merged


def test_expired_days_keep_their_totals_after_a_stop(spark, store, monkeypatch):
    expected = sorted(r[:6] for r in store.daily_totals().collect())
    before = _files(spark, store.days)
    apply = ReplaceablePartitions._apply

    def stop_at_events(self, values):
        if self is store.days:
            raise RuntimeError("stopped")
        apply(self, values)

    june_3 = dt.date(2025, 6, 3)
    with monkeypatch.context() as patched:
        patched.setattr(ReplaceablePartitions, "_apply", stop_at_events)
        with pytest.raises(RuntimeError, match="stopped"):
            store.expire(june_3)
    for _ in range(2):
        store.expire(june_3)
        totals = store.daily_totals().collect()
        assert sorted(r[:6] for r in totals) == expected
        assert all(r.expired == (r.event_date < june_3) for r in totals)
    assert {r.event_id for r in store.events().collect()} == {"d"}
    assert _day(before, 3) == _day(_files(spark, store.days), 3)
    # only the row received on 1 June leaves the quarantine
    assert {r.event_id for r in store.late.read().collect()} == {"e", "f"}
    store.add_events(store.events().withColumn("event_date", F.lit(dt.date(2025, 6, 1))))
    store.expire(june_3)
    assert sorted(r[:6] for r in store.daily_totals().collect()) == expected
