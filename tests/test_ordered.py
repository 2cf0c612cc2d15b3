"""Neighbours in order against a window, with one key holding most rows and tiny batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.operators.ordered import neighbour_in_order


def _rows(spark):
    base = dt.datetime(2026, 1, 1)
    data = []
    for i in range(600):
        key = "hot" if i % 5 else f"k{i % 17}"
        data.append((key, base + dt.timedelta(minutes=i), i, f"v{i % 7}" if i % 11 else None))
    data.append((None, base, 10_000, "x"))
    return spark.createDataFrame(data, "k string, t timestamp, i int, v string")


def test_times_in_a_repeated_hour_stay_exact(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = 1762061400  # 2025-11-02 05:30 UTC; New York repeats this hour
        rows = spark.createDataFrame([("a", first), ("a", first + 3600)], "k string, s long").withColumn("t", F.timestamp_seconds("s"))
        got = neighbour_in_order(rows, "k", ["t"], ["t"], "previous", partitions=2)
        assert [r[0] for r in got.where("has_previous").select(F.unix_seconds("previous_t")).collect()] == [first]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_matches_window_lag_and_lead(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = _rows(spark)
        w = Window.partitionBy("k").orderBy("t", "i")
        want = {
            r.i: (r.pv, r.nv, r.pt)
            for r in df.select(
                "i",
                F.when(F.col("k").isNotNull(), F.lag("v").over(w)).alias("pv"),
                F.when(F.col("k").isNotNull(), F.lead("v").over(w)).alias("nv"),
                F.when(F.col("k").isNotNull(), F.lag("t").over(w)).alias("pt"),
            ).collect()
        }
        prev = neighbour_in_order(df, "k", ["t", "i"], ["v", "t"], "previous", partitions=6)
        nxt = neighbour_in_order(df, "k", ["t", "i"], ["v"], "next", partitions=6)
        got_prev = {r.i: (r.previous_v, r.previous_t) for r in prev.collect()}
        got_next = {r.i: r.next_v for r in nxt.collect()}
        assert len(got_prev) == len(got_next) == len(want)
        for i, (pv, nv, pt) in want.items():
            assert got_prev[i] == (pv, pt), i
            assert got_next[i] == nv, i
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
