from __future__ import annotations

import os
import random
import zlib

from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.toxicity import _model, maximal_segments, toxic_passages, word_score
from tests.conftest import data_root


def test_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.toxic_documents(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    tested = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    hits = sum(p and y for p, y in tested)
    # About one toxic label in twelve stands at a text without any telling word.
    assert hits / sum(y for _, y in tested) > 0.9
    assert hits / sum(p for p, _ in tested) > 0.95


def test_maximal_segments_equal_a_plain_search():
    def plain(scores, lo, hi):
        runs = [(sum(scores[i:j]), -(j - i), -i) for i in range(lo, hi) for j in range(i + 1, hi + 1)]
        if not runs or max(runs)[0] <= 0:
            return []
        total, size, start = max(runs)
        start, end = -start, -start - size
        return plain(scores, lo, start) + [(start, end, total)] + plain(scores, end, hi)

    rnd = random.Random(1)
    for _ in range(300):
        scores = [rnd.choice([-3, -2, -1, 1, 2, 4]) + rnd.random() / 100 for _ in range(rnd.randrange(14))]
        got = [(s, e, round(v, 6)) for s, e, v in maximal_segments(scores)]
        assert got == [(s, e, round(v, 6)) for s, e, v in plain(scores, 0, len(scores))]


def test_odd_rows(spark):
    rnd = random.Random(2)

    def plain():
        return " ".join(f"w{rnd.randrange(500)}" for _ in range(30))

    # Made-up texts: "grubble" stands for an insult.
    rows = [(i, f"{plain()} grubble{'x' * (i % 3)} {plain()}" if i % 8 == 0 else plain(), 0.5) for i in range(480)]
    docs = spark.createDataFrame([*rows, (None, None, 0.5), (1000, "", 0.5), (0, rows[0][1], 0.5)], "doc_id int, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)] + [(None, 1), (3, None), (4, 0)], "doc_id int, toxic int")
    got = toxic_passages(docs, labels).collect()
    assert len(got) == 483
    assert all((r.score > 0.7) == bool(r.doc_id is not None and r.doc_id < 480 and r.doc_id % 8 == 0) for r in got)
    assert {(p.start, p.end) for r in got for p in r.passages} == {(30, 31)}
    assert toxic_passages(docs, labels.limit(0)).where("score != 0").count() == 0
    assert toxic_passages(docs.limit(0), labels).count() == 0
    fewer = toxic_passages(docs, labels, most_labels=300).collect()
    assert sum((r.score > 0.5) == bool(r.doc_id is not None and r.doc_id < 480 and r.doc_id % 8 == 0) for r in fewer) > 460


def test_rare_clean_words_stay_in_a_large_model(spark):
    # Made-up words: "grubble" stands for an insult.
    clean = spark.range(210_000).select(F.concat(F.lit("grubbl"), "id").alias("word"), F.lit(0.0).alias("toxic"), F.lit(1.0).alias("clean"))
    insult = spark.createDataFrame([("grubble", 1e6, 0.0)], clean.schema)
    model = _model(clean.unionByName(insult), 1.0)
    assert all(f"grubbl{i} " in model for i in range(210_000))
    assert word_score("grubbl7", model, 1.0) < word_score("grubblish", model, 1.0) < word_score("grubble", model, 1.0)
