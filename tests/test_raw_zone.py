"""Landing and reading the raw zone: exact round trips and batch replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.plans import extract
from landfall.session import work_dir
from landfall.sources import objects, raw_zone
from tests.conftest import rows_of_sql

# Made-up bodies for the test: pretty-printed, broken, blank and non-ASCII text.
BODIES = [
    ("a", '{"results": [\n  {"gender": "x"}\n]}'),
    ("b", '{"results":[{"gender":'),
    ("c", "   "),
    ("d", '{"results":[{"name":{"first":"Zoë \\u00e9"}}]}'),
]


def _objects(spark, day):
    return spark.createDataFrame(
        [(k, 1, dt.datetime(2026, 5, day, 12, tzinfo=dt.timezone.utc), b) for k, b in BODIES],
        "object_key string, request_id long, landed_at timestamp, body string",
    )


def test_round_trip_is_exact_and_relanding_replaces(spark):
    zone = f"{work_dir(spark, 'zone-test')}/raw"
    raw_zone.land(_objects(spark, 1), zone)
    raw_zone.land(_objects(spark, 1), zone)
    raw_zone.land(_objects(spark, 2).where(F.col("object_key") == "a"), zone)
    back = raw_zone.read_landed(spark, zone)
    assert back.where(F.col("batch_id") == "20260501").count() == len(BODIES)
    got = {r.object_key: r.body for r in back.where(F.col("batch_id") == "20260501").collect()}
    assert got == dict(BODIES)
    assert back.where(F.col("batch_id") == "20260502").count() == 1


def test_land_raw_counts_every_nonempty_body_intact(spark, tables_dir):
    got = {r.batch_id: (r.objects, r.intact) for r in extract.land_raw(spark, tables_dir).collect()}
    want = rows_of_sql(
        tables_dir,
        "SELECT strftime(landed_at, '%Y%m%d') AS b, count(*) FROM raw_envelopes WHERE length(body) > 0 GROUP BY 1",
    )
    assert got == {b: (n, n) for b, n in want}


def _landed_one_by_one(spark, zone, rows):
    """Made-up objects (key, day, body), each in a file of its own."""
    at = [(k, i, dt.datetime(2026, 5, day, 12, tzinfo=dt.timezone.utc), body) for i, (k, day, body) in enumerate(rows)]
    landed = spark.createDataFrame(at, "object_key string, request_id long, landed_at timestamp, body string")
    raw_zone.land(landed.withColumn("run", F.col("request_id")), zone, ["batch_id", "run"])


def _zone(spark, zone):
    rows = raw_zone.read_runs(spark, zone).select("object_key", "request_id", "batch_id", "body", "file").collect()
    files = {}
    for r in rows:
        files.setdefault(r.batch_id, set()).add(r.file)
    return sorted(tuple(r)[:4] for r in rows), {b: len(f) for b, f in files.items()}, {r.file for r in rows}


def test_packing_keeps_every_object_in_few_files(spark):
    zone = f"{work_dir(spark, 'pack-test')}/raw"
    rows = [(f"a {i}:00", 1, f"{i}\n" * 100) for i in range(40)] + [("b", 2, ""), ("c", 2, "é\r\n"), ("d", 2, "é\r\n"), ("big", 3, "x" * 9000), ("e", 3, "")]
    _landed_one_by_one(spark, zone, rows)
    before, files, _ = _zone(spark, zone)
    assert files == {"20260501": 40, "20260502": 3, "20260503": 2}
    size = {day: sum(len(b.encode()) for _, d, b in rows if d == day) for day in (1, 2, 3)}
    assert raw_zone.pack(spark, zone, 4000).count() == 2
    after, files, names = _zone(spark, zone)
    assert after == before
    assert all(files[f"2026050{day}"] <= 1 + 2 * size[day] / 4000 for day in size) and files["20260502"] == 1
    assert raw_zone.pack(spark, zone, 4000).count() == 0
    assert _zone(spark, zone) == (after, files, names)

    late = [("late", 2, "new")]
    raw_zone.land(
        spark.createDataFrame([("late", 99, dt.datetime(2026, 5, 2, 12, tzinfo=dt.timezone.utc), "new")], "object_key string, request_id long, landed_at timestamp, body string")
        .withColumn("run", F.lit(99)), zone, ["batch_id", "run"],
    )
    assert [r.batch_id for r in raw_zone.pack(spark, zone, 4000).collect()] == ["20260502"]
    again, files, _ = _zone(spark, zone)
    assert len(again) == len(after) + len(late) and files["20260502"] == 1


def test_a_batch_whose_new_files_are_not_whole_stays_as_it_was(spark, monkeypatch):
    zone = f"{work_dir(spark, 'pack-test')}/raw"
    _landed_one_by_one(spark, zone, [("a", 1, "x"), ("b", 1, "y"), ("c", 2, "z"), ("d", 2, "z")])
    before = _zone(spark, zone)
    land = raw_zone.land
    monkeypatch.setattr(raw_zone, "land", lambda objects, *args: land(objects.where("object_key <> 'b'"), *args))
    assert [r.batch_id for r in raw_zone.pack(spark, zone).collect()] == ["20260502"]
    after = _zone(spark, zone)
    assert after[0] == before[0] and after[1] == {"20260501": 2, "20260502": 1}


def test_scan_finds_odd_names_and_empty_files(spark):
    root = f"{work_dir(spark, 'scan-test')}/zone"
    files = {"raw_data/people_data2026-05-01 10:20:30.json": "a\r\nb", "raw/batch_id=20260502/people-1f.json": "", "top %20é.json": "x"}
    for name, text in files.items():
        objects.put(f"{root}/{name}", text.encode())
    got = {r.object_key: (r.batch_id, r.body) for r in raw_zone.scan_objects(spark, root).collect()}
    assert got == dict(zip(files, [("20260501", "a\r\nb"), ("20260502", ""), (None, "x")]))
    assert raw_zone.scan_objects(spark, f"{root}/none").count() == 0
