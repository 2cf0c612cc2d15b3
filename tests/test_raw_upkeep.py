"""Cleaning, comparing and retyping the typed record table against direct readings of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall import contract
from landfall.operators.reconcile import without_replays
from landfall.plans import raw
from landfall.session import work_dir
from landfall.sources import versions
from landfall.sources.tables import read_table
from tests import brute_force as brute
from tests.conftest import assert_same_rows

INTS = {"street_number", "dob_age", "registered_age"}


def flat(record) -> tuple:
    """The 34 flat columns of a parsed record."""
    return tuple(v if name in INTS else brute.text(v) for v, name in ((brute.get(record, p), name) for p, name in contract.FLAT_COLUMNS))


def bodies(spark, tables_dir):
    return {r.object_key: r.body for r in read_table(spark, tables_dir, "raw_envelopes").select("object_key", "body").collect()}


def typed(spark, tables_dir):
    rows = read_table(spark, tables_dir, "person_records").select("object_key", "pos", *[F.col(p).alias(n) for p, n in contract.FLAT_COLUMNS])
    found = defaultdict(list)
    for r in rows.collect():
        found[r.object_key].append((r.pos, tuple(r)[2:]))
    return found


def test_clean_replayed_records(spark, tables_dir):
    assert_same_rows(raw.clean_replayed_records(spark, tables_dir), tables_dir, raw.RECORDS_WITHOUT_REPLAYS_SQL)


def test_replays_of_made_up_records(spark):
    day = dt.datetime(2026, 5, 1)
    rows = [
        ("a", 0, day, (None, None), "x"), ("a", 0, day, None, "x"), ("a", 0, day, None, "x"), ("a", 0, day - dt.timedelta(1), ("u", "v"), "x"),
        ("a", 1, day, None, None), ("A", 0, day, None, "x"), ("b", 0, day, ("u", None), "hidden 1"), ("b", 0, day, ("u", None), "hidden 2"),
        *[("hot", 7, day, None, "same")] * 50, (None, 0, day, None, "x"), (None, 0, day, None, "x"),
    ]
    records = spark.createDataFrame(rows, "object_key string, pos int, ingested_at timestamp, name struct<first: string, last: string>, more string")
    once = without_replays(records)
    got = Counter((r.object_key, r.pos, r.name and tuple(r.name), r.more) for r in once.collect())
    want = [(k, p, n, m) for k, p, t, n, m in rows if t == day]
    assert got == Counter(set(want))
    assert once.exceptAll(without_replays(once)).isEmpty() and without_replays(once).count() == once.count()


def test_a_replacement_that_stops_changes_nothing(spark):
    root = work_dir(spark, "versions")
    with pytest.raises(FileNotFoundError):
        versions.read(spark, root)
    versions.replace(spark.range(3), root)
    old = versions.read(spark, root)
    with pytest.raises(Exception):
        versions.replace(spark.range(9).select(F.raise_error(F.lit("made-up failure")).alias("id")), root)
    assert versions.read(spark, root).count() == 3
    versions.replace(versions.read(spark, root).where("id > 0"), root)
    assert versions.read(spark, root).count() == 2 and old.count() == 3


def test_raw_typed_reconciliation(spark, tables_dir):
    have, want = typed(spark, tables_dir), []
    for key, body in bodies(spark, tables_dir).items():
        expected = dict(enumerate(map(flat, brute.results_of(body)))) if brute.reason(body) is None else {}
        found = defaultdict(set)
        for pos, row in have[key]:
            found[pos].add(row)
        changed = sum(found[p] != {row} for p, row in expected.items() if p in found)
        want.append((key, len(expected), len(found), len(expected.keys() - found), len(found.keys() - expected), changed))
    assert sorted(tuple(r) for r in raw.raw_typed_reconciliation(spark, tables_dir).collect()) == sorted(want)


def test_reconciliation_tells_rows_apart(spark):
    """Made-up objects: one record missing, one surplus, one changed in one of its two rows."""
    env = spark.createDataFrame([("a", '{"results":[{"email":"x","phone":null},{"email":"y"},{}]}'), ("b", "[")], "object_key string, body string")
    person = contract.PERSON_SCHEMA
    rows = [("a", 0, "x"), ("a", 0, "x"), ("a", 1, "y"), ("a", 1, "Y"), ("a", 9, "z"), ("b", 0, "z"), ("c", 0, "z")]
    records = spark.createDataFrame(rows, "object_key string, pos int, email string").select(
        "object_key", "pos", *[F.col("email") if f.name == "email" else F.lit(None).cast(f.dataType).alias(f.name) for f in person.fields]
    )
    got = sorted(tuple(r) for r in raw.compare_typed(env, records).collect())
    assert got == [("a", 3, 3, 1, 1, 1), ("b", 0, 1, 0, 1, 0)]


def test_retype_from_raw(spark, tables_dir):
    have, texts = typed(spark, tables_dir), bodies(spark, tables_dir)
    valid = {k for k, b in texts.items() if brute.reason(b) is None}
    want = Counter((k, p, row) for k, rows in have.items() if k not in valid for p, row in rows)
    want += Counter((k, p, flat(e)) for k in valid for p, e in enumerate(brute.results_of(texts[k])))
    got = raw.retype_from_raw(spark, tables_dir).collect()
    assert Counter((r.object_key, r.pos, tuple(r)[3:]) for r in got) == want
    assert all(r.fetched_at is not None for r in got)
