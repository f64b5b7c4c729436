"""Feed decoding, validation and storage on feed messages built in the tests (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from headway.operators.positions import normalize_positions, validate_positions
from headway.plans.ingest import ingest_payloads
from headway.plans.reconcile import reconcile
from headway.schemas import PAYLOADS
from headway.sources.feed import decode_feed, feed_entities, feed_file_summary, feed_message_class
from headway.sources.store import PositionStore
from headway.streaming.ingest import ingest_stream

EPOCH = 1799073960  # 2027-01-04 14:46:00 UTC


def _feed(entities):
    cls = feed_message_class()
    m = cls()
    m.header.gtfs_realtime_version = "2.0"
    m.header.timestamp = EPOCH
    for e in entities:
        m.entity.add().CopyFrom(e)
    return m


def _entity(eid, **kw):
    e = feed_message_class()().entity.add()
    e.id = eid
    v = e.vehicle if kw else None
    if kw.get("trip") is not None:
        v.trip.SetInParent()
        for k, val in kw["trip"].items():
            setattr(v.trip, k, val)
    if kw.get("position") is not None:
        for k, val in kw["position"].items():
            setattr(v.position, k, val)
    if kw.get("vehicle_id", "absent") != "absent":
        v.vehicle.SetInParent()
        if kw["vehicle_id"] is not None:
            v.vehicle.id = kw["vehicle_id"]
    for f in ("timestamp", "stop_id", "current_status", "occupancy_status", "current_stop_sequence"):
        if f in kw:
            setattr(v, f, kw[f])
    return e


def payloads(spark, files: dict[str, bytes]):
    now = dt.datetime(2027, 1, 4, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, now, len(b), b) for p, b in files.items()], PAYLOADS)


@pytest.fixture()
def sample(spark):
    alert = feed_message_class()().entity.add()
    alert.id = "alert-1"
    alert.alert.header_text.translation.add(text="Detour")
    good = _feed([
        _entity("bare", timestamp=EPOCH),
        _entity("empty-trip", trip={}, position={"latitude": 37.7749, "longitude": -122.5}, vehicle_id=None,
                current_status=0, timestamp=EPOCH),
        alert,
        _entity("bad-stop", trip={"trip_id": "T1", "route_id": "14", "direction_id": 1}, vehicle_id="V1", stop_id="abc",
                timestamp=EPOCH),
        _entity("ok", trip={"trip_id": "T2", "route_id": "14"}, vehicle_id="V2", stop_id="5358", timestamp=EPOCH,
                position={"latitude": 37.5, "longitude": -122.25, "bearing": 90.0, "speed": 10.0}, occupancy_status=3),
    ]).SerializeToString()
    no_entities = _feed([]).SerializeToString()
    return payloads(spark, {
        "f/good.pb": good,
        "f/good-retry.pb": good,
        "f/truncated.pb": good[:-3],
        "f/empty.pb": b"",
        "f/html.pb": b"<html><body>502 Bad Gateway</body></html>",
        "f/none.pb": no_entities,
    })


def test_file_summary(spark, sample):
    got = {r.path: (r.status, r.entity_count, r.vehicle_entities) for r in feed_file_summary(decode_feed(sample)).collect()}
    assert got == {
        "f/good.pb": ("ok", 5, 4),
        "f/good-retry.pb": ("ok", 5, 4),
        "f/truncated.pb": ("corrupt", None, None),
        "f/empty.pb": ("empty", None, None),
        "f/html.pb": ("corrupt", None, None),
        "f/none.pb": ("ok", 0, 0),
    }


def test_entities_and_error_rows(spark, sample):
    rows = feed_entities(decode_feed(sample)).collect()
    errors = sorted(r.path for r in rows if r.error is not None)
    assert errors == ["f/empty.pb", "f/html.pb", "f/truncated.pb"]
    good = sorted((r.entity_index, r.entity_id, r.has_alert) for r in rows if r.path == "f/good.pb")
    assert good == [(0, "bare", False), (1, "empty-trip", False), (2, "alert-1", True), (3, "bad-stop", False), (4, "ok", False)]


def test_null_and_default_rules(spark, sample):
    rows = {r.entity_index: r for r in normalize_positions(decode_feed(sample)).collect() if r.path == "f/good.pb"}
    assert sorted(rows) == [0, 1, 3, 4]
    bare, empty = rows[0], rows[1]
    assert (bare.trip_id, bare.route_id, bare.direction_id, bare.vehicle_id, bare.lat, bare.active) == (None, None, None, None, None, False)
    assert (empty.trip_id, empty.route_id, empty.direction_id, empty.vehicle_id, empty.active) == ("", "", 0, "", False)
    assert (empty.lat, empty.bearing, empty.speed_mph, empty.current_status) == (37.774898529052734, None, None, 0)
    assert bare.current_status is None and rows[4].occupancy == 3 and rows[4].speed_mph == 10.0
    assert rows[4].timestamp == dt.datetime(2027, 1, 4, 6, 46)


def test_rejects_name_their_rule(spark, sample):
    rows = {r.entity_index: r for r in validate_positions(normalize_positions(decode_feed(sample))).collect() if r.path == "f/good.pb"}
    assert not rows[0].accepted and "vehicle_id" in rows[0].reject_reason
    assert not rows[3].accepted and "stop_id" in rows[3].reject_reason
    assert rows[4].accepted and rows[4].stop_int == 5358 and rows[4].reject_reason is None


def test_store_replay_is_idempotent(spark, sample, scratch):
    store = PositionStore(spark, scratch)
    first = ingest_payloads(sample, store, "b1")
    again = ingest_payloads(sample, store, "b1")
    assert (first.stored, again.stored) == (4, 0)
    rows = store.read().collect()
    assert len(rows) == 4 and len({r.id for r in rows}) == 4
    assert {r.path for r in rows} == {"f/good.pb", "f/good-retry.pb"}
    assert store.rejects().count() == 4
    # Stored plus rejected rows are exactly the decoded vehicle rows.
    decoded = {(r.path, r.entity_index) for r in normalize_positions(decode_feed(sample)).collect()}
    kept = {(r.path, r.entity_index) for r in rows} | {(r.path, r.entity_index) for r in store.rejects().collect()}
    assert kept == decoded and len(decoded) == 8


def test_stream_matches_batch_across_restart(spark, sample, scratch):
    landing = f"{scratch}/landing"
    sample.where("path < 'f/h'").write.parquet(f"{landing}/wave1")
    ckpt, store_root = f"{scratch}/ckpt", f"{scratch}/store"
    ingest_stream(spark, landing, store_root, ckpt, fmt="parquet", available_now=True, max_files_per_trigger=1).awaitTermination()
    sample.where("path >= 'f/h'").write.parquet(f"{landing}/wave2")
    ingest_stream(spark, landing, store_root, ckpt, fmt="parquet", available_now=True, max_files_per_trigger=1).awaitTermination()
    ingest_stream(spark, landing, store_root, ckpt, fmt="parquet", available_now=True).awaitTermination()
    streamed = sorted((r.path, r.entity_index) for r in PositionStore(spark, store_root).read().collect())
    batch_store = PositionStore(spark, f"{scratch}/batch")
    ingest_payloads(sample, batch_store, "all")
    assert streamed == sorted((r.path, r.entity_index) for r in batch_store.read().collect())


def _land(folder, files: dict[str, bytes]) -> None:
    import os

    for name, data in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(data)


def test_batch_and_stream_over_landed_binary_files(spark, scratch):
    from headway.plans.ingest import ingest_batch

    good = _feed([_entity("ok", trip={"trip_id": "T2"}, vehicle_id="V2", timestamp=EPOCH,
                          position={"latitude": 37.5, "longitude": -122.25})]).SerializeToString()
    landing = f"{scratch}/landing"
    _land(landing, {"agency=SF/a.pb": good, "agency=SF/b.pb": good[:-2], "agency=SF/c.pb": b""})
    result = ingest_batch(spark, landing, f"{scratch}/batch", "day-1")
    assert result.stored == 1
    assert ingest_batch(spark, landing, f"{scratch}/batch", "day-1").stored == 0

    stream_store = f"{scratch}/stream"
    ingest_stream(spark, landing, stream_store, f"{scratch}/ckpt", available_now=True).awaitTermination()
    _land(landing, {"agency=SF/d.pb": good})
    ingest_stream(spark, landing, stream_store, f"{scratch}/ckpt", available_now=True).awaitTermination()
    rows = PositionStore(spark, stream_store).read().collect()
    assert sorted(r.path.rsplit("/", 1)[-1] for r in rows) == ["a.pb", "d.pb"]


def test_failed_micro_batch_is_retried_not_skipped(spark, sample, scratch, monkeypatch):
    import headway.streaming.ingest as streaming

    landing = f"{scratch}/landing"
    sample.write.parquet(landing)
    ckpt, store_root = f"{scratch}/ckpt", f"{scratch}/store"
    real = streaming.ingest_payloads

    def failing(*args, **kwargs):
        raise OSError("store unavailable")  # a made-up outage for the test

    monkeypatch.setattr(streaming, "ingest_payloads", failing)
    q = ingest_stream(spark, landing, store_root, ckpt, fmt="parquet", available_now=True)
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(streaming, "ingest_payloads", real)
    ingest_stream(spark, landing, store_root, ckpt, fmt="parquet", available_now=True).awaitTermination()
    rows = PositionStore(spark, store_root).read().collect()
    assert len(rows) == 4 and len({(r.path, r.entity_index) for r in rows}) == 4


def test_numeric_batch_keys_keep_their_rejects(spark, sample, scratch):
    store = PositionStore(spark, scratch)
    ingest_payloads(sample, store, "20270104")
    batches = {r.batch for r in store.rejects().select("batch").distinct().collect()}
    assert len(batches) == 1 and next(iter(batches)).startswith("20270104.a")
    assert store.rejects().count() == 4


def test_invalid_text_marks_the_file_corrupt(spark):
    # Hand-encoded feed whose entity id is the single byte 0xFF (not UTF-8), made up for the test.
    bad_text = bytes([0x0A, 0x05, 0x0A, 0x03]) + b"2.0" + bytes([0x12, 0x03, 0x0A, 0x01, 0xFF])
    good = _feed([_entity("ok", vehicle_id="V", timestamp=EPOCH)]).SerializeToString()
    got = {r.path: r.status for r in feed_file_summary(decode_feed(payloads(spark, {"bad.pb": bad_text, "good.pb": good}))).collect()}
    assert got == {"bad.pb": "corrupt", "good.pb": "ok"}


def test_file_level_decode_gives_the_same_summary(spark, sample):
    from headway.sources.feed import decode_files

    full = sorted(tuple(r) for r in feed_file_summary(decode_feed(sample)).collect())
    files = sorted(tuple(r) for r in feed_file_summary(decode_files(sample)).collect())
    assert full == files and len(files) == 6


def test_reconciling_stores_what_was_lost_and_nothing_twice(spark, scratch, sample):
    whole = PositionStore(spark, f"{scratch}/whole")
    ingest_payloads(sample, whole, "all")
    everything = {(r.path, r.entity_index): r.id for r in whole.read().collect()}
    assert len(set(everything.values())) == len(everything) > 0

    store = PositionStore(spark, f"{scratch}/store")
    ingest_payloads(sample.where("path = 'f/good.pb'"), store, "first")
    kept = {(r.path, r.entity_index): r.id for r in store.read().collect()}
    got = {r.path: tuple(r)[1:] for r in reconcile(sample, store).collect()}
    n = len(kept)
    assert got["f/good.pb"] == (4, n, 4 - n, n, n) and got["f/good-retry.pb"] == (4, n, 4 - n, 0, n)
    assert all(got[f"f/{name}.pb"] == (0, 0, 0, 0, 0) for name in ("truncated", "empty", "html", "none"))
    after = {(r.path, r.entity_index): r.id for r in store.read().collect()}
    assert set(after) == set(everything) and len(set(after.values())) == len(after) and after.items() >= kept.items()
    assert {r.stored_before - r.stored_after for r in reconcile(sample, store).collect()} == {0}
    assert store.read().count() == len(everything)
