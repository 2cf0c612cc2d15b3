"""Importance resampling against a direct computation of features, gains and ranks."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter

from landfall.llm import queries
from landfall.llm.resampling import resampled
from tests.llm.conftest import sorted_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def features(text):
    w = words(text)
    return [zlib.crc32(f.encode()) % 10_000 for f in [*w, *map(" ".join, zip(w, w[1:]))]]


def drawn(docs, target):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    n, m = sum(s.values()), sum(t.values())
    out = []
    for i, text in docs:
        f = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (n + 10_000) / ((s[b] + 1) * (m + 10_000)))) for b in f]
        weight = sum(gains) // len(gains) if f else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words(text))])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0, r[1]))
    for rank, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


def test_drawn_documents(spark, text_tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{text_tables}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{text_tables}/benchmark.parquet").select("text").collect()]
    got = queries.drawn_documents(spark, text_tables)
    assert {t for _, t in got.dtypes} == {"bigint"}
    assert sorted_rows(got) == drawn(docs, target)


def test_odd_rows(spark):
    # Made-up texts for the test.
    texts = [None, "", " \n.", "One", "ÉÀ x y", "a " * 30, "b c " * 10, "B,C-" * 10, "a " * 30, "İ ß 𝒳𝒴 " * 20, "x" * 100_000, "w " * 50_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "a " * 30), (None, "b c " * 10), (None, "b c " * 10)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id int, text string, weight int")
    for target in (["b c b c", None], []):
        found = resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"))
        assert sorted_rows(found.drop("n_words")) == drawn(rows, target)
    assert resampled(docs.limit(0), docs).count() == 0
