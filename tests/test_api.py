"""The API source with made-up transports: failures become rows, never exceptions."""

from __future__ import annotations

from pyspark.sql import functions as F

from landfall.plans.extract import extract
from landfall.session import work_dir
from landfall.sources import api, objects


class FakeTransport:
    """Made-up answers keyed by request id; id 4 raises like a broken client library."""

    answers = {
        1: (200, '{"results":[{"gender":"female"},{"gender":"male"}],"info":{"results":2}}', None),
        2: (404, None, "HTTP 404"),
        3: (None, None, "ConnectionError"),
        5: (200, "null", None),
        6: (200, '{"error":"busy"}', None),
        7: (200, '{"results":[', None),
    }

    def __call__(self, request_id, url, timeout):
        assert timeout == 10.0
        if request_id == 4:
            raise TimeoutError("made-up timeout")
        return self.answers[request_id]


def _requests(spark):
    return spark.createDataFrame([(i, f"https://api.invalid/?n={i}") for i in range(1, 8)], "request_id long, url string")


def test_fetch_and_summarize_never_raise(spark):
    responses = api.fetch(_requests(spark), FakeTransport())
    got = {r.request_id: (r.status, r.error, r.record_count) for r in api.summarize(responses).collect()}
    assert got == {
        1: (200, None, 2),
        2: (404, "HTTP 404", None),
        3: (None, "ConnectionError", None),
        4: (None, "TimeoutError", None),
        5: (200, None, None),
        6: (200, None, None),
        7: (200, None, None),
    }


def test_extract_lands_only_usable_bodies(spark):
    responses = api.fetch(_requests(spark), FakeTransport(), max_parallel=3)
    zone = f"{work_dir(spark, 'api-test')}/raw"
    out = {r.request_id: (r.outcome, r.reason) for r in extract(responses, zone).collect()}
    assert out == {
        1: ("landed", None),
        2: ("skipped", "http_status"),
        3: ("skipped", "no_connection"),
        4: ("skipped", "no_connection"),
        5: ("skipped", "json_null"),
        6: ("landed", None),
        7: ("skipped", "not_json"),
    }
    landed = spark.read.json(zone).collect()
    assert sorted(r.body for r in landed) == sorted([FakeTransport.answers[1][1], FakeTransport.answers[6][1]])


def _resident_mb() -> int:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * 4096 // 1_000_000


def test_worker_holds_few_responses_at_a_time(spark):
    def transport(request, timeout):
        return _resident_mb(), "x" * 1_000_000, None  # made-up body; the status tells the worker's memory

    requests = spark.range(500).select(F.col("id").alias("request_id"))
    used = [r.status for r in api.fetch(requests, transport, max_parallel=1).select("status").collect()]
    assert len(used) == 500 and max(used) - min(used) < 400


def test_worker_holds_few_written_files_at_a_time(spark):
    def write(path, content):
        if (used := _resident_mb()) > 700:
            raise MemoryError(used)

    rows = spark.range(0, 600, 1, 1).select("id", F.concat(F.lit("f"), "id").alias("path"), F.repeat(F.lit("x"), 1_000_000).alias("text"))
    written = objects.write_each(rows, "path", "text", write)
    assert written.columns == ["id", "error"]
    assert [tuple(r) for r in written.groupBy("error").count().collect()] == [(None, 600)]
