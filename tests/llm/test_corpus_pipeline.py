"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def words(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def texts(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_decontamination_keeps_clean_rows_with_the_same_id_or_none(spark, tmp_path):
    spark.createDataFrame([("q", words("item", 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    dirty = f"{words('a')} {words('item', 12)}"
    clean = [(None, words("b")), (None, words("c")), ("x", words("d")), ("y", words("e")), ("y", words("e")), (None, None)]
    docs = spark.createDataFrame([*clean, (None, dirty), ("x", dirty), ("z", dirty)], "doc_id string, text string")
    got = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert got.columns == docs.columns and texts(got) == Counter(clean)


def test_near_copies_are_judged_by_their_own_text(spark, tmp_path):
    rows = [
        ("a", words("a")), ("b", words("a") + " more"),  # near copies: the smaller id stays
        ("b", words("b")),  # another text under the id of a dropped one
        ("c", words("c")), ("c", words("d")),  # two texts, one id
        (None, words("e")), (None, words("e") + " more"), (None, words("e")),  # a group without ids
        (None, words("f")), ("f", words("f") + " more"),  # the one with an id stays
        ("g", words("g")), ("g", words("g")),
        (None, words("h")),
    ]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    kept = texts(got)
    unnamed = [(i, t) for i, t in kept if i is None and t.startswith("e0")]
    assert got.columns == docs.columns and len(unnamed) == 1
    assert kept == Counter([rows[0], rows[2], rows[3], rows[4], unnamed[0], rows[9], rows[10], rows[12]])


def odd_documents(spark):
    """Made-up rows: no text, no id, no host, blanks, repeats and a made-up credential."""
    good = words("w", 200)
    rows = [
        (1, None, "en", "a", 0), (2, "", "en", None, 0), (None, good, None, "a", 5), (3, f"{good} password=hunter22", "en", "a", 5),
        (4, good + " x", "en", None, 5), (4, good + " x", "en", None, 5), (5, "too short", "en", "b", 9), (6, words("z", 9000), "en", "b", 1),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_quality_stage_keeps_good_rows_as_they_are(spark, tmp_path):
    docs = odd_documents(spark)
    got = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((tuple(r) for r in docs.collect() if len((r.text or "").split()) >= 50), key=repr)
    assert corpus_pipeline.keep_good(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_secret_stage_masks_and_keeps_every_row(spark, tmp_path):
    docs = odd_documents(spark)
    got = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path))
    want = Counter((r.doc_id, r.text and r.text.replace("password=hunter22", "[masked]")) for r in docs.collect())
    assert got.columns == docs.columns and texts(got) == want
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.collect())


def test_packing_stage_holds_every_token_once(spark, tmp_path):
    docs = odd_documents(spark)
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    pieces = [p for r in packed for p in r.pieces]
    sizes = {}
    for p in pieces:
        sizes.setdefault((p.id, p.doc_tokens), []).append((p.start, p.length))
    assert {i for i, _ in sizes} == {r.doc_id for r in docs.collect()}
    for (i, total), parts in sizes.items():
        copies = 2 if i == 4 else 1
        assert sum(length for _, length in parts) == copies * total
    assert all(sum(p.length for p in r.pieces) <= 4096 for r in packed)


def test_whole_pipeline(spark, tmp_path):
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", words("z", 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Texts 3, 4 and the one without an id are near copies; 6 holds the benchmark item.
    assert {p.id for r in packed for p in r.pieces} == {3}
