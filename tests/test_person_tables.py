"""Person tables that join: values of the latest record, lasting keys and usernames that nobody shares."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from landfall import contract
from landfall.plans import people
from landfall.session import work_dir
from landfall.sources import versions
from tests.conftest import rows_of_sql

PATHS = {name: next(p for p, n in contract.FLAT_COLUMNS if n == source) for t in contract.PUBLISHED_TABLES.values() for name, source in t}


def check_names(rows):
    """Each shared name stays with one person; the others get digits and meet no given name."""
    given = defaultdict(list)
    for r in rows:
        given[r.source_username].append(r)
    names = Counter(r.username for r in rows if r.username is not None)
    assert max(names.values()) == 1
    for source, sharing in given.items():
        if source is None:
            assert all(r.username is None for r in sharing)
            continue
        assert sum(r.username == source for r in sharing) == 1
        for r in sharing:
            more = r.username.removeprefix(source)
            assert r.username.startswith(source) and (not more or more.isascii() and more.isdigit() and r.username not in given)


def test_joinable_person_tables(spark, tables_dir):
    got = people.joinable_person_tables(spark, tables_dir).collect()
    check_names(got)
    assert len({r.person_id for r in got}) == len(got) and None not in {r.person_id for r in got}
    values = ", ".join(f"{PATHS[c]}::VARCHAR" for c in contract.LOADED_COLUMNS)
    want = rows_of_sql(tables_dir, f"SELECT login.uuid, {values} FROM ({people.LATEST_PERSON_SQL})")
    columns = ["source_username" if c == "username" else c for c in contract.LOADED_COLUMNS]
    assert Counter((r.uuid, *[r[c] for c in columns]) for r in got) == Counter(want)


def records(spark, persons, day=1):
    """Typed records with only a uuid and a username."""
    frame = spark.createDataFrame(persons, "uuid string, username string")
    none = {f.name: F.lit(None).cast(f.dataType) for f in contract.PERSON_SCHEMA.fields}
    login = contract.PERSON_SCHEMA["login"].dataType
    account = F.struct(*[(F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in login.fields])
    at = F.make_timestamp(F.lit(2026), F.lit(5), F.lit(day), F.lit(0), F.lit(0), F.lit(0))
    order = {"object_key": F.lit("a"), "pos": F.lit(0), "fetched_at": at, "ingested_at": at}
    return frame.select(*[c.alias(n) for n, c in {**order, **none, "login": account}.items()])


def test_persons_keep_their_key(spark):
    """Made-up persons: names that end in digits, a shared empty name, an absence, newcomers with known names."""
    root = work_dir(spark, "person-tables-test")
    first = [("a", "ann"), ("b", "ann"), ("c", "ann1"), ("d", "ann1"), ("e", ""), ("f", ""), ("g", None), ("h", None), (None, "ann"), ("z", "9" * 30)]
    one = {r.uuid: r for r in people.publish_persons(spark, records(spark, first), root).collect()}
    check_names(one.values())
    assert one.keys() == {u for u, _ in first if u}
    later = [("b", "ann"), ("n", "ann"), ("c", "ann1"), ("m", "ann1"), ("d", "ann1")]
    two = {r.uuid: r for r in people.publish_persons(spark, records(spark, later, 2), root).collect()}
    check_names(two.values())
    three = {r.uuid: r for r in people.publish_persons(spark, records(spark, first + later, 3), root).collect()}
    assert all(two[u].person_id == one[u].person_id for u in one.keys() & two.keys())
    ids = {u: r.person_id for u, r in (one | two).items()}
    assert len(set(ids.values())) == len(ids) and ids == {u: r.person_id for u, r in three.items()}
    assert all(three[u].username == one[u].username for u in "abcd")


def test_four_tables_change_together(spark):
    root = work_dir(spark, "together-test")
    versions.replace_together({"a": spark.range(1), "b": spark.range(1)}, root)
    with pytest.raises(Exception):
        versions.replace_together({"a": spark.range(5), "b": spark.range(5).select(F.raise_error(F.lit("made-up failure")).alias("id"))}, root)
    assert [versions.read(spark, root, t).count() for t in "ab"] == [1, 1]
    versions.replace_together({"a": spark.range(2), "b": spark.range(2)}, root)
    assert [versions.read(spark, root, t).count() for t in "ab"] == [2, 2]
