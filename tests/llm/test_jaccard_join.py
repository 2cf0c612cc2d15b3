from __future__ import annotations

import os
import random

import numpy as np
import pytest

from landfall.llm.jaccard_join import fragment_marks, jaccard_components, size_levels
from tests.conftest import data_root


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    owners, parent = {}, list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        for e in s:
            owners.setdefault(e, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for e in s for j in owners[e] if j < i}:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                parent[find(i)] = find(j)
    lowest = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            lowest[find(i)] = min(d, lowest.get(find(i), d))
    return sorted(((d, len(s), lowest.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=repr)


def got(spark, rows, width, percent):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    return sorted((tuple(r) for r in jaccard_components(df, width=width, percent=percent).collect()), key=repr)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, width, percent):
    rnd = random.Random(width)
    rows = [(None, "no id here"), (1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "one"), (6, "Ein Wort mehr"), (6, "ein wort MEHR")]
    for base in range(12):
        words = [f"w{rnd.randrange(3000)}" for _ in range(rnd.choice([8, 12, 13, 40, 150, 600]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randrange(0, max(2, len(words) // 30))):
                copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(10**6)}"
            if rnd.random() < 0.3:
                del copy[: rnd.randrange(len(copy) // 8 + 1)]
            rows.append((100 + len(rows), " ".join(copy)))
    assert got(spark, rows, width, percent) == brute(rows, width, percent)


def test_empty_table(spark):
    assert got(spark, [], 5, 80) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    docs = spark.read.parquet(os.path.join(data_root(), folder, "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    result = jaccard_components(docs, width=3, percent=90)
    assert sorted((tuple(r) for r in result.collect()), key=repr) == brute(rows, 3, 90)


def test_linked_sets_share_the_fragments_they_need():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        bounds = size_levels(percent)
        for n in [*range(bounds[0], 60), 200, 1500]:
            a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
            gone = rng.integers(0, n * (100 - percent) // 100 + 1)
            new = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
            b = np.sort(rng.permutation(a)[gone:])
            while 100 * len(b[np.isin(b, a)]) >= percent * (len(a) + 1 + (~np.isin(b, a)).sum()) and len(new):
                b, new = np.union1d(b, new[:1]), new[1:]
            for x, y in ((a, b), (b, a)):
                marks, needs = fragment_marks(x, percent, bounds)
                both = np.isin(marks, fragment_marks(y, percent, bounds)[0])
                assert any((both & (needs == need)).sum() >= need for need in set(needs.tolist())), (percent, n)
