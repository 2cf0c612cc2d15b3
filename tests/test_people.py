"""Person-level jobs: reference SQL for the latest state and history, union-find for clusters."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from landfall.operators import identity
from landfall.operators.components import connected_components
from landfall.plans import people
from landfall.session import work_dir
from landfall.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_person_latest_by_uuid(spark, tables_dir):
    assert_same_rows(people.person_latest_by_uuid(spark, tables_dir), tables_dir, people.PERSON_LATEST_SQL)


def test_merge_order_does_not_matter(spark, tables_dir):
    records = read_table(spark, tables_dir, "person_records")
    late = records.where("ingested_at >= '2026-04-01'")
    early = records.where("ingested_at < '2026-04-01'")
    table = f"{work_dir(spark, 'merge-order')}/t"
    identity.merge_latest(spark, late, table, buckets=4)
    identity.merge_latest(spark, early, table, buckets=4)
    assert_same_rows(identity.read_latest(spark, table), tables_dir, people.PERSON_LATEST_SQL)


def test_merge_compares_only_persons_who_may_change(spark, tables_dir):
    from pyspark.sql import functions as F

    records = read_table(spark, tables_dir, "person_records")
    table = f"{work_dir(spark, 'merge-again')}/t"
    identity.merge_latest(spark, records, table, buckets=4)
    persons = spark.read.parquet(table)
    undecided = {r.uuid for r in identity.merge_conflicts(records).collect()}  # full ties, compared again each time
    assert {r.uuid for r in identity.changed_persons(records, persons).collect()} == undecided
    # Made-up values greater than all others: the record ties with the stored one and wins.
    one = identity.latest_rows(records).orderBy("uuid").limit(1).withColumn("gender", F.lit("\U0010ffff")).withColumn("phone", F.lit("changed"))
    assert [r.uuid for r in identity.changed_persons(one, persons).collect()] == [one.first().uuid]
    n = persons.count()
    identity.merge_latest(spark, one, table, buckets=4)
    merged = identity.read_latest(spark, table)
    assert merged.count() == n and [r.uuid for r in merged.where("phone = 'changed'").collect()] == [one.first().uuid]


def test_person_history_scd2(spark, tables_dir):
    assert_same_rows(people.person_history_scd2(spark, tables_dir), tables_dir, people.ADDRESS_HISTORY_SQL)


def test_identity_clusters_match_union_find(spark, tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "person_records.parquet"), columns=["object_key", "pos", "login", "email"]).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        node = ("n", r["object_key"], r["pos"])
        parent.setdefault(node, node)
        keys = []
        uuid = (r["login"] or {}).get("uuid")
        if uuid is not None:
            keys.append(("k", "u:" + uuid))
        if r["email"] is not None:
            keys.append(("k", "e:" + r["email"].strip().lower()))
        for k in keys:
            parent.setdefault(k, k)
            union(node, k)
    members = {}
    for n in parent:
        if n[0] == "n":
            members.setdefault(find(n), []).append(n)
    want = []
    for group in members.values():
        smallest = min((n[1].encode("utf-8"), n[2]) for n in group)
        cid = f"{smallest[0].decode('utf-8')}#{smallest[1]}"
        want.extend((n[1], n[2], cid, len(group)) for n in group)
    got = [tuple(r) for r in people.identity_clusters(spark, tables_dir).collect()]
    assert sorted(got) == sorted(want)


def test_person_merge_conflicts(spark, tables_dir):
    assert_same_rows(people.person_merge_conflicts(spark, tables_dir), tables_dir, people.MERGE_CONFLICTS_SQL)


def test_merge_rewrites_only_touched_buckets(spark, tables_dir):
    import glob

    from pyspark.sql import functions as F

    records = read_table(spark, tables_dir, "person_records")
    table = f"{work_dir(spark, 'merge-buckets')}/t"
    local = table[len("file:"):] if table.startswith("file:") else table
    identity.merge_latest(spark, records, table, buckets=8)

    def files():
        return {d: sorted(os.listdir(d)) for d in glob.glob(f"{local}/bucket=*")}

    before = files()
    one = records.where(F.col("login.uuid").isNotNull()).limit(1).select("login.uuid").first()[0]
    update = records.where(F.col("login.uuid") == one)
    identity.merge_latest(spark, update, table, buckets=8)
    after = files()
    changed = [d for d in before if before[d] != after.get(d)]
    assert len(changed) == 1
    assert_same_rows(identity.read_latest(spark, table), tables_dir, people.PERSON_LATEST_SQL)


def test_components_with_a_hot_key_match_union_find(spark):
    # Made-up graph: 3000 nodes share one hot key, a few small chains hang off the side.
    edges = [(f"o{i}", 0, "e:hot") for i in range(3000)]
    edges += [("p1", 0, "u:a"), ("p2", 0, "u:a"), ("p2", 0, "u:b"), ("p3", 0, "u:b"), ("o5", 0, "u:c"), ("q1", 0, "u:c")]
    nodes = sorted({(o, p) for o, p, _ in edges} | {("lone", 0)})
    ndf = spark.createDataFrame(nodes, "object_key string, pos int")
    edf = spark.createDataFrame(edges, "object_key string, pos int, hub string")
    got = {(r.object_key, r.pos): (r.label.object_key, r.label.pos) for r in identity.record_clusters(ndf, edf).collect()}
    assert got[("q1", 0)] == ("o0", 0) and got[("o2999", 0)] == ("o0", 0)
    assert got[("p3", 0)] == ("p1", 0)
    assert got[("lone", 0)] == ("lone", 0)
    assert len(got) == len(nodes)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(7, 7), (None, 1), (900, 901)], "a int, b int")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}
    assert connected_components(edges.limit(0)).count() == 0
