"""Secret scans and conversation formatting, both made of built-in functions only."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.conversations import formatted_paths, read_loss, read_turns
from landfall.llm.secrets import RULES, masked, trigram_query, with_secret_spans
from tests.llm.conftest import sorted_rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def base_spans(text):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text, re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_documents_with_secrets(spark, text_tables):
    want = []
    for doc_id, text in spark.read.parquet(f"{text_tables}/documents.parquet").select("doc_id", "text").collect():
        spans = base_spans(text or "")
        kinds = [k for *_, k in spans]
        want.append((doc_id, *map(kinds.count, ["assign", "access", "hex"]), sha(",".join(f"{k}:{s}:{e}" for s, _, e, k in spans))))
    assert any(sum(r[1:4]) for r in want) or "sf0.001" in text_tables
    got = queries.documents_with_secrets(spark, text_tables)
    assert sorted_rows(got.drop("spans")) == sorted(want, key=repr)


def test_masks_of_many_overlapping_secrets(spark):
    """Made-up spans, some within others, over a text with characters outside the basic plane."""
    chance = random.Random(5)
    rows = []
    for n in (0, 1, 2, 255, 256, 257, 1500):
        text = "".join(chance.choice("ab é😀\n") for _ in range(3 * n + 5))
        starts = sorted(chance.randrange(len(text)) for _ in range(n))
        rows.append((text, [(s, min(len(text), s + chance.randint(1, 6))) for s in starts]))
    frame = spark.createDataFrame(rows, "text string, spans array<struct<start: long, end: long>>")
    for r in frame.select("text", "spans", masked(F.col("text"), F.col("spans")).alias("clean")).collect():
        want, at = [], 0
        for start, end in r.spans:
            if start >= at:
                want += [r.text[at:start], "[masked]"]
            at = max(at, end)
        assert r.clean == "".join(want) + r.text[at:]


def test_secrets_in_odd_rows(spark):
    # Made-up credentials for the test.
    texts = [
        "password=hunter22 and", "ПАРОЛЬ 𝒳 API_KEY: 'abc.def-1' token=x token = 12345", "AKIA" + "Q" * 16, "f" * 24, "f" * 23, None, "",
        "token=" + "0123456789abcdef" * 2, "secret=token: abcdefgh", "-----BEGIN RSA PRIVATE KEY-----", "apikey=" + "z" * 5000,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id int, text string, kinds int")
    got = with_secret_spans(docs).withColumn("clean", masked(F.col("text"), F.col("spans"))).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        own = [tuple(s) for s in r.spans if s["kind"] != "pem"]
        assert own == base_spans(r.text or "")
    clean = {r.doc_id: r.clean for r in got}
    assert clean[0] == "[masked] and" and clean[7] == "[masked]" and clean[9] == "[masked]" and clean[4] == "f" * 23 and clean[5] is None
    assert with_secret_spans(docs.limit(0)).count() == 0


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("AKIA[A-Z0-9]{16,}") == [[{"aki", "kia"}]]
    assert trigram_query("ab?cd+") == [] and trigram_query("x(?:foo|ba)") == [[{"xba"}, {"xfo", "foo"}]]
    assert trigram_query("abc.*def") == [[{"abc"}], [{"def"}]]
    assert [bool(trigram_query(r.pattern)) for r in RULES] == [True, True, False, True, True, True]


def digests(rows):
    done = {}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")):
        done.setdefault(conv_id, []).append((role or "", text or ""))
    return sorted(
        (c, len(t), sha("".join(f"{r}\n{x}\n" for r, x in t)), sum(len(x) for r, x in t if r == "assistant"), sha("".join(x for r, x in t if r == "assistant")))
        for c, t in done.items()
    )


def test_formatted_conversations(spark, text_tables):
    turns = spark.read.parquet(f"{text_tables}/conversations.parquet").where("conv_id is not null")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").fillna(-1, ["turn"]).collect()]
    got = queries.formatted_conversations(turns)
    assert sorted_rows(got.drop("formatted_chars")) == sorted(digests(rows), key=repr)


def test_escapes_and_long_threads(spark):
    # Made-up turns that try to break the format.
    nasty = ["</turn>\n<turn user\n", "\\", "\\\\</turn", "<\\/turn>", "<\\turn <turn", "\n\n", "", None, "<\\n>", "### Assistant: </turn> ok"]
    rows = [(1, i, "assistant" if i % 2 else "us\ner<\\n>", t) for i, t in enumerate(nasty)] + [(2, i, "assistant", f"{i} ") for i in range(300)]
    got = queries.formatted_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert sorted_rows(got.drop("formatted_chars")) == sorted(digests(rows), key=repr)


def test_best_branches_of_reply_trees(spark):
    # Made-up replies: a root with two branches, a tree of one, a circle and a repeated row.
    rows = [
        ("a", 1, None, "user", "q", 0.0), ("a", 2, 1, "assistant", "good", 2.0), ("a", 3, 1, "assistant", "bad", 1.0),
        ("a", 4, 3, "user", "more", 0.5), ("a", 2, 1, "assistant", "good", 2.0), ("b", 1, 99, "assistant", None, None),
        ("c", 1, 2, "user", "x", 1.0), ("c", 2, 1, "user", "y", 1.0), (None, 1, None, "user", "z", 1.0),
    ]
    replies = spark.createDataFrame(rows, "tree string, node int, parent int, role string, text string, score double")

    def said(branches):
        found = formatted_paths(replies, branches).withColumns({"t": read_turns(F.col("text")), "l": read_loss(F.col("text"), F.col("loss"))})
        return {(r.tree, r["rank"]): ([t.text for t in r.t], r.l) for r in found.collect()}

    assert said(1) == {("a", 1): (["q", "good"], "good"), ("b", 1): ([""], "")}
    assert said(5) == said(1) | {("a", 2): (["q", "bad", "more"], "bad")}
    assert formatted_paths(replies.limit(0)).count() == 0
