"""Erased persons and expired objects against direct readings of the rules, on given and made-up data."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall import contract
from landfall.operators import redact
from landfall.plans import raw, retention
from landfall.session import work_dir
from landfall.sources import raw_zone
from landfall.sources.tables import read_table
from tests import brute_force as brute


def erased(value, ending="0"):
    """(value, records emptied) by way of the parsed value."""
    count = 0
    if isinstance(value, dict) and isinstance(value.get("results"), list):
        for i, record in enumerate(value["results"]):
            if isinstance(record, dict) and isinstance(record.get("login"), dict):
                uuid = record["login"].get("uuid")
                if uuid is not None and brute.text(uuid).endswith(ending):
                    value["results"][i] = {}
                    count += 1
    return value, count


def test_erase_persons(spark, tables_dir):
    bodies = {r.object_key: r.body for r in read_table(spark, tables_dir, "raw_envelopes").collect()}
    typed = defaultdict(int)
    for r in read_table(spark, tables_dir, "person_records").select("object_key", F.col("login.uuid").alias("uuid")).collect():
        typed[r.object_key] += (r.uuid or "").endswith("0")
    got = retention.erase_persons(spark, tables_dir).collect()
    assert Counter(r.object_key for r in got) == Counter(bodies.keys() | typed.keys())
    assert any(r.raw_erased for r in got) and any(r.typed_erased for r in got)
    for r in got:
        assert r.typed_erased == typed[r.object_key]
        ok, value = brute.parse(bodies.get(r.object_key))
        if not ok:
            assert (r.body, r.raw_erased) == (None, None)
            continue
        value, count = erased(value)
        assert (json.loads(r.body), r.raw_erased) == (value, count)
        assert count or r.body == bodies[r.object_key]


# Made-up bodies: repeated members, escapes, long numbers, an id that is a number, records that are none.
BODY = (
    ' {"results":[{"login":{"uuid":"a1","uuid":"b\\u0030"},"n":1.50},{"login":{"uuid":"a1"},"n":12345678901234567890123},'
    '{"login":{"uuid":"é0"},"login":{"uuid":"a1"}},{"login":{"uuid":70}},null,[{"login":{"uuid":"x0"}}],{"login":"x0"},{"login":{"uuid":null}}] ,"uuid":"x0"}'
)


def test_everything_else_keeps_its_text():
    places = redact.account_uuids(BODY)
    assert [(p, u) for p, _, _, u in places] == [(0, "a1"), (0, "b0"), (1, "a1"), (2, "é0"), (2, "a1"), (3, "70")]
    text = redact.emptied(BODY, {(s, e) for _, s, e, u in places if u.endswith("0")})
    assert text == (
        ' {"results":[{},{"login":{"uuid":"a1"},"n":12345678901234567890123},{},{},null,[{"login":{"uuid":"x0"}}],'
        '{"login":"x0"},{"login":{"uuid":null}}] ,"uuid":"x0"}'
    )
    assert redact.account_uuids("[1,]") is None and redact.account_uuids(None) is None and redact.account_uuids("5") == []


def typed_rows(spark, rows):
    """Typed records with only a uuid and an e-mail address."""
    frame = spark.createDataFrame(rows, "object_key string, pos int, uuid string, email string")
    login = contract.PERSON_SCHEMA["login"].dataType
    account = F.struct(*[(F.col("uuid") if f.name == "uuid" else F.lit(None).cast(f.dataType)).alias(f.name) for f in login.fields])
    values = {"email": F.col("email"), "login": account}
    return frame.select("object_key", "pos", *[values.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in contract.PERSON_SCHEMA.fields])


def test_expire_raw_objects(spark, tables_dir):
    compared = {r.object_key: r.missing + r.changed for r in raw.raw_typed_reconciliation(spark, tables_dir).collect()}
    for run_date in (dt.date(2026, 7, 1), dt.date(2027, 1, 1)):
        limit = dt.datetime.combine(run_date - dt.timedelta(90), dt.time())
        want = {}
        for r in read_table(spark, tables_dir, "raw_envelopes").withColumn("at", F.date_format("landed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect():
            sound = brute.reason(r.body) is None and not compared[r.object_key]
            want[r.object_key] = (r.at, "kept" if dt.datetime.fromisoformat(r.at) >= limit else "deleted" if sound else "held")
        got = retention.expire_raw_objects(spark, tables_dir, run_date).withColumn("at", F.date_format("landed_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()
        assert len(got) == len(want) and {r.object_key: (r.at, r.state) for r in got} == want
    assert "deleted" in {state for _, state in want.values()}


def test_objects_that_share_a_file_with_deleted_ones_stay(spark, monkeypatch):
    """Made-up objects of one file: typed in full, empty, not typed, broken and recent."""
    old, new = dt.datetime(2026, 1, 1, 23, 59, 59, 999999), dt.datetime(2026, 1, 2)
    one = '{"results":[{"email":"x"}]}'
    rows = [("typed", old, one), ("empty", old, '{"results":[]}'), ("untyped", old, one), ("broken", old, "{"), ("recent", new, '{"results":[]}')]
    env = spark.createDataFrame([(k, i, t, b) for i, (k, t, b) in enumerate(rows)], "object_key string, request_id long, landed_at timestamp, body string")
    records = typed_rows(spark, [("typed", 0, None, "x"), ("typed", 0, None, "x"), ("typed", 1, None, "more")])
    records = records.withColumn("login", F.lit(None).cast(contract.PERSON_SCHEMA["login"].dataType))
    zone = f"{work_dir(spark, 'expiry-test')}/raw"
    raw_zone.land(env.coalesce(1).withColumn("run", F.lit("r")), zone, ["batch_id", "run"])

    def stop(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as broken:
        broken.setattr(raw_zone, "land", stop)
        with pytest.raises(OSError):
            retention.expire(spark, zone, records, dt.date(2026, 1, 3), 1)
    assert raw_zone.read_landed(spark, zone).count() == 5 and raw_zone.deleted(spark, zone).isEmpty()
    for _ in range(2):
        got = {r.object_key: r.state for r in retention.expire(spark, zone, records, dt.date(2026, 1, 3), 1).collect()}
        assert got == {"typed": "deleted", "empty": "deleted", "untyped": "held", "broken": "held", "recent": "kept"}
        left = {r.object_key: r.body for r in raw_zone.read_landed(spark, zone).collect()}
        assert left == {k: b for k, _, b in rows if got[k] != "deleted"}
