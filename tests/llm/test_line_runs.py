"""Repeated lines against a direct reading of the rule, and the index of runs by itself."""

from __future__ import annotations

import hashlib
import string
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.line_runs import KEY, LineRuns, without_repeated_lines
from tests.llm.conftest import sorted_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def kept_lines(rows, least_length=20, least_docs=3):
    """(id, kept text, lines, dropped lines) per (id, text)."""
    def order(i):
        return (i is not None, i or 0)

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_length or len(holders[key(x)]) < least_docs or max(holders[key(x)], key=order) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_documents_without_repeated_lines(spark, text_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{text_tables}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, text, n, gone in kept_lines(rows)]
    assert any(r[2] for r in want)
    assert sorted_rows(queries.documents_without_repeated_lines(spark, text_tables)) == sorted(want, key=repr)


def test_odd_rows(spark):
    # Made-up texts for the test.
    footer, accent = "Subscribe to our newsletter!", "ÀÉÎ all rights reserved   İI"
    rows = [
        (1, f"{footer}\none\n{footer}"), (2, f"two\n  {footer.upper()}\t\r"), (3, footer), (3, f"again {accent}\n{footer}\n{footer}"),
        (4, None), (5, ""), (6, "\n\n"), (None, accent), (None, f"{accent}\n{footer}"), (7, accent), (8, f"{accent.lower()}\n{accent} "),
        (9, "short\nshort"), (10, "short"), (11, "short"), (11, "short"), (12, "\n".join([accent] * 3000)),
    ]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, lines string, dropped int")
    for batches in (1, 6):
        assert sorted_rows(without_repeated_lines(docs, batches=batches)) == kept_lines(rows)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_runs_stay_few_and_disjoint(spark):
    index, seen = LineRuns(spark, fanout=3, buckets=4), Counter()
    for batch in range(10):
        keys = [*range(batch, 40, 3), *range(100 * batch, 100 * batch + 5)]
        seen.update(keys)
        holders = spark.createDataFrame([(k, -k, batch) for k in keys], "k1 long, k2 long, id int")
        index.add(holders)
    assert [len(level) for level in index.levels] == [1, 0, 1]
    held = [r.k1 for run in index.runs() for r in run.collect()]
    assert sorted(held) == sorted(seen)
    got = {r.k1: r.docs for r in index.repeated(3).collect()}
    assert got == {k: n for k, n in seen.items() if n >= 3}
    plan = index.runs()[0].join(index.runs()[-1], KEY, "left_anti").select(F.count("*"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    index.close()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_runs_")]
