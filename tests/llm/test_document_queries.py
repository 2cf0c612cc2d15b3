"""Operators with one row per document, against slow readings of their rules over the tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.decontamination import benchmark_matches
from landfall.llm.licenses import TemplateAutomaton, license_matches
from landfall.llm.quality import host_rates, measured, quality_verdicts
from tests.conftest import data_root
from tests.llm.conftest import sorted_rows

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def alnum(text):
    return ALNUM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contaminated_documents(spark, text_tables):
    docs = spark.read.parquet(f"{text_tables}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{text_tables}/benchmark.parquet").select("item_id", "text").collect()
    windows = {}
    for item, text in items:
        w = alnum(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    want = []
    for doc_id, text in docs:
        w, hit, found = alnum(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if (k := tuple(w[i : i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[k]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    assert any(r[5] for r in want)
    assert sorted_rows(queries.contaminated_documents(spark, text_tables).drop("n_near")) == sorted(want, key=repr)


def test_proximity_and_odd_rows(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [
        (1, f"x {item} y", 7), (2, item.replace("gamma delta", "delta and gamma"), 7), (3, item[:-6], 7), (4, None, 7),
        (None, item, 7), (5, "", 7), (5, "", 7), (6, "Solo!", 7), (7, f"{item} {item}", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, window int")
    bench = spark.createDataFrame([("a", item), ("a", item), ("b", item), (None, item), ("c", None), ("d", "solo")], "item_id string, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, r.n_near, *r["items"]) for r in benchmark_matches(docs, bench).collect()}
    assert got == {
        (1, 12, 10, 0, "a", "b"), (2, 11, 0, 1), (3, 9, 0, 0), (4, 0, 0, 0), (None, 10, 10, 0, "a", "b"), (5, 0, 0, 0),
        (6, 1, 1, 0, "d"), (7, 20, 20, 0, "a", "b"),
    }
    assert benchmark_matches(docs, bench).count() == len(rows)
    assert benchmark_matches(docs.limit(0), bench).count() == 0
    assert benchmark_matches(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_licensed_documents(spark, text_tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    want = []
    for doc_id, text in spark.read.parquet(f"{text_tables}/documents.parquet").select("doc_id", "text").collect():
        w = alnum(text)
        found = [(i, l) for p, l in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in found]
        want.append((doc_id, len(w), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({l for _, l in found}))))
    assert any(r[2] for r in want)
    got = queries.licensed_documents(spark, text_tables)
    assert sorted_rows(got.drop("labels", "score")) == sorted(want, key=repr)
    assert got.where(~F.col("score").between(0, 1)).count() == 0


def test_template_regions():
    machine = TemplateAutomaton("you may [not ever] use this <2> file")
    accepts = lambda text: machine.match(text.encode().split(), 0)
    assert accepts("you may use this file") == 5
    assert accepts("you may not ever use this very big file today") == 9
    assert accepts("you may not use this file") == -1
    assert accepts("you may use this one two three file") == -1
    assert accepts("you may use this") == -1
    assert TemplateAutomaton("[a] b").first == {b"a", b"b"}


def test_license_texts_and_odd_rows(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"
    rows = [(1, mit), (2, mit.replace("restriction", "limits")), (3, None), (4, ""), (None, "cc by nc cc by nc")]
    got = {r.doc_id: (r["labels"], len(r.places), round(r.score, 3)) for r in license_matches(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: (["mit-text"], 1, 1.0), 2: ([], 0, 0.0), 3: ([], 0, 0.0), 4: ([], 0, 0.0), None: (["cc-by-nc"], 2, 1.0)}


def test_judged_documents(spark, text_tables):
    want = []
    for doc_id, text in spark.read.parquet(f"{text_tables}/documents.parquet").select("doc_id", "text").collect():
        text = text or ""
        w = BLANK.findall(text)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if BLANK.search(x)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        want.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    got = queries.judged_documents(spark, text_tables)
    assert sorted_rows(got.drop("kept", "host_rate")) == sorted(want, key=repr)
    assert got.where("kept and base_failed").count() == 0


def test_unreliable_hosts_lose_only_documents_that_break_a_rule(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = clean + " #" * 20
    rows = [("bad", noisy)] * 40 + [("bad", clean)] * 3 + [("good", clean)] * 40 + [("good", noisy), (None, clean), (None, None), ("few", noisy)]
    docs = spark.createDataFrame([(i, t, s, 1) for i, (s, t) in enumerate(rows)], "doc_id int, text string, source string, n_words int")
    got = quality_verdicts(docs)
    assert got.columns == [*docs.columns, "quality"] and got.count() == len(rows)
    kept = Counter((r.source, r.text == noisy) for r in got.where("quality.kept").collect())
    assert kept[("bad", True)] == 0 and kept[("bad", False)] == 3
    assert kept[("good", False)] == 40 and kept[("good", True)] == 1 and kept[(None, False)] == 1
    rates = {r.host: r.rate for r in host_rates(measured(docs, "text", ["source"], "m"), "source", "m").collect()}
    assert rates["bad"] > 0.8 > rates["few"] > rates["good"]
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_kept_documents_agree_with_held_out_quality_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null and crc32(cast(doc_id as string)) % 3 = 1")
    judged = queries.judged_documents(spark, folder).where("not base_failed").join(labels, "doc_id")
    found = Counter((r.quality, r.kept) for r in judged.select("quality", "kept").collect())
    assert found[(1, True)] > 900 and found[(1, False)] == 0
    assert found[(0, False)] > 50 and found[(0, True)] <= 0.05 * found[(0, False)]


def test_breaches_weigh_more_on_worse_hosts(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    # Made-up texts with 15 and 40 symbols in 100 words.
    slight, heavy = clean + "#" * 15, clean + "#" * 40
    hosts = {"fine": 1, "fair": 20, "poor": 45}
    rows = [(h, t) for h, n in hosts.items() for t in [slight, heavy] + ["short"] * n + [clean] * (98 - n)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id int, text string, source string")
    got = quality_verdicts(docs).where("quality.kept").collect()
    assert {(r.source, r.text == heavy) for r in got if r.text in (slight, heavy)} == {("fine", False), ("fine", True), ("fair", False)}
    assert sum(r.text == clean for r in got) == 3 * 98 - sum(hosts.values())


def test_hosts_of_one_document_are_judged_alike(spark):
    # Made-up texts: a tenth of them breaks a rule badly, some slightly, each on a host of its own.
    clean = " ".join(f"word{i}" for i in range(100))
    texts = [clean + "#" * 11] * 40 + [clean + "#" * 90] * 40 + [clean] * 320
    rows = [(i, t, f"host{i}") for i, t in enumerate(texts)] + [(1000 + i, t, f"large{i % 4}") for i, t in enumerate(texts)]
    got = quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, source string")).where("quality.kept").collect()
    for first in (0, 1000):
        kept = Counter(texts[r.doc_id - first] for r in got if first <= r.doc_id < first + 1000)
        assert kept[texts[0]] == 40 and kept[clean] == 320


def test_benchmark_words_repeated_in_a_very_long_text(spark):
    # Made-up text: one word of the item over and over, the item itself once.
    item = "the cat sat on the mat and the dog ran"
    docs = spark.createDataFrame([(1, "the " * 60_000 + item), (2, "the " * 60_000)], "doc_id int, text string")
    got = {r.doc_id: r.n_hit for r in benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id int, text string")).collect()}
    assert got == {1: 10, 2: 0}


def test_gnu_statements_and_whole_license_texts(spark):
    notice = "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    lines = bsd.split("\n")
    want = [
        ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
        ("under the GNU Affero General Public License version 3", ["agpl-3"]),
        (notice, ["gpl-notice", "lgpl-2.1"]),
        (mit, ["mit-text", "mit-whole"]), (mit.replace("sublicense, ", ""), ["mit-text"]),
        (bsd, ["bsd-3-whole", "bsd-text"]), ("\n".join(lines[:3] + lines[4:]), ["bsd-2-whole", "bsd-text"]), ("\n".join(lines[:2] + lines[3:]), ["bsd-text"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(want)], "doc_id int, text string")
    assert {r.doc_id: r["labels"] for r in license_matches(docs).collect()} == {i: labels for i, (_, labels) in enumerate(want)}
