"""Approximate reports held to their error bounds against exact figures."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from landfall.operators import requests
from landfall.plans import reports
from tests.conftest import duck


def _within(est, exact, rel=0.05):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= rel * exact


def test_distinct_people_per_day(spark, tables_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck(tables_dir).execute(reports.EXACT_PEOPLE_PER_DAY_SQL).fetchall()}
    got = {r.day: (r.records, r.approx_persons) for r in reports.approx_distinct_people_per_day(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day][0] == n
        assert _within(got[day][1], d), (day, got[day], d)


def test_distinct_usernames_by_nat(spark, tables_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck(tables_dir).execute(reports.EXACT_USERNAMES_BY_NAT_SQL).fetchall()}
    got = {r.nat: (r.records, r.approx_usernames) for r in reports.approx_distinct_usernames_by_nat(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for nat, (n, d) in exact.items():
        assert got[nat][0] == n and _within(got[nat][1], d), (nat, got[nat], d)


def test_age_quantiles_rank_error(spark, tables_dir):
    ages = {}
    for nat, age in duck(tables_dir).execute(
        "SELECT nat, dob.age FROM person_records WHERE dob.age IS NOT NULL"
    ).fetchall():
        ages.setdefault(nat, []).append(age)
    for r in reports.approx_age_quantiles(spark, tables_dir).collect():
        values = sorted(ages[r.nat])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - slack <= q * n <= hi + slack, (r.nat, q, v)


def test_top_cities(spark, tables_dir):
    exact = dict(duck(tables_dir).execute(reports.EXACT_CITY_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    got = {r.city: r.est_records for r in reports.approx_top_cities(spark, tables_dir).collect()}
    for city, c in exact.items():
        if c >= 0.001 * n:
            assert city in got
    for city, est in got.items():
        assert exact[city] >= 0.0005 * n
        assert abs(est - exact[city]) <= 0.0005 * n


def test_nat_sample_is_real_rows_without_repeats(spark, tables_dir):
    counts = {}
    for key in duck(tables_dir).execute("SELECT object_key, pos, nat FROM person_records").fetchall():
        counts[key] = counts.get(key, 0) + 1
    got = {}
    for r in reports.nat_sample_for_review(spark, tables_dir).collect():
        k = (r.object_key, r.pos, r.nat)
        got[k] = got.get(k, 0) + 1
    for k, c in got.items():
        assert k in counts and c <= counts[k]
    rows, sampled = sum(counts.values()), sum(got.values())
    assert sampled > 0 and abs(sampled - 0.01 * rows) <= 5 * math.sqrt(0.01 * rows)


def test_latency_percentiles_by_rank(spark):
    days = {date(2026, 5, 1): 999, date(2026, 5, 2): 40}
    rows = [(datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc), 3 * i) for d, n in days.items() for i in range(1, n + 1)]
    fetches = spark.createDataFrame(rows, "requested_at timestamp, elapsed_ms int")
    got = {r.day: r for r in requests.fetch_latency_percentiles(fetches).collect()}
    assert set(got) == set(days)
    for day, n in days.items():
        assert got[day].requests == n
        assert abs(got[day].p50_ms / 3 - 0.5 * n) <= 0.01 * n + 1
        assert abs(got[day].p95_ms / 3 - 0.95 * n) <= 0.01 * n + 1
