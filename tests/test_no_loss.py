"""Re-running, retrying and failing runs lose nothing that was landed or published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.functions.text import parse_iso_utc
from landfall.plans.extract import extract
from landfall.session import work_dir
from landfall.sources import api, objects, raw_zone

BODY = '{"results":[{"gender":"female","name":{"first":"Ada"}}],"info":{"results":1}}'


def envelopes(spark, *keys):
    """Made-up raw objects of one day; a key that begins with "bad" has a broken body."""
    day = dt.datetime(2026, 5, 30, 12)
    rows = [(k, i, day, "[" if k.startswith("bad") else BODY) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, "object_key string, request_id long, landed_at timestamp, body string")


def responses(spark, *ids):
    return spark.createDataFrame([(i, 200, None, BODY) for i in ids], "request_id long, status int, error string, body string")


def test_two_extracts_on_one_day_keep_both_objects(spark):
    zone = f"{work_dir(spark, 'no-loss')}/raw"
    for request in (1, 2):
        assert [r.outcome for r in extract(responses(spark, request), zone).collect()] == ["landed"]
    assert {r.request_id for r in raw_zone.read_landed(spark, zone).collect()} == {1, 2}


def test_an_object_that_cannot_be_written_fails_alone(spark):
    zone = f"{work_dir(spark, 'no-loss')}/raw"

    def broken(path, content):
        if "people-2" in path:
            raise OSError("made-up write error")
        objects.put(path, content)

    rows = extract(responses(spark, 1, 2, 3), zone, write=broken).orderBy("request_id").collect()
    assert [(r.outcome, r.landed_key is None, r.reason) for r in rows] == [
        ("landed", False, None), ("failed", True, "write failed: OSError"), ("landed", False, None)
    ]
    landed = raw_zone.read_landed(spark, zone).orderBy("request_id").collect()
    assert [(r.request_id, r.object_key, r.body) for r in landed] == [(i, rows[i - 1].landed_key, BODY) for i in (1, 3)]


def test_requests_are_spread_over_tasks_and_called_once(spark):
    requests = spark.createDataFrame([(i, "https://api.invalid/") for i in range(60)], "request_id long, url string").coalesce(1)

    def transport(request, timeout):
        from pyspark import TaskContext

        return TaskContext.get().partitionId(), None, None

    rows = api.fetch(requests, transport).collect()
    assert sorted(r.request_id for r in rows) == list(range(60)) and len({r.status for r in rows}) > 3


def test_iso_dates_without_time_or_offset(spark):
    texts = ["2015-06-01", "2015-06-01T10:11:12", "2015-06-01T10:11:12.5+02:00", "2015-06-01T10:11Z", "2015", "June", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_iso_utc(F.col("s")), "yyyy-MM-dd HH:mm:ss.S")).collect()]
    assert got == ["2015-06-01 00:00:00.0", "2015-06-01 10:11:12.0", "2015-06-01 08:11:12.5", "2015-06-01 10:11:00.0", None, None, None]
