"""Benchmark decontamination with a positional inverted index over the training texts.

A benchmark item is searched as its windows of consecutive words. For every window the two
terms that are rarest in the training texts are its anchors. The index stores, per document
and anchor term, the places of that term; shifting each list by the anchor's place in its
window turns it into window starts, and the two lists of a window are intersected. What is
left is compared word by word. Frequent words never enter the index, so its size follows the
rare words of the benchmark.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.words import Memo, alnum_words, signed_hash, utf8, values
from landfall.session import stored

#: Slots of the filter that tells tasks which terms to look at: 2 MB whatever the benchmark's
#: size. Terms that share a slot by chance only add work.
FILTER_BITS = 21


def _windows(benchmark: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """(item, window, terms): the windows of every item; ``window`` hashes its words."""

    def run(batches):
        for batch in batches:
            items, windows, terms = [], [], []
            for item, text in zip(batch.column("item").to_pylist(), values(batch.column("text"))):
                words = alnum_words(text or b"")
                for i in range(max(1, len(words) - length + 1) if words else 0):
                    part = words[i : i + length]
                    items.append(item)
                    windows.append(signed_hash(b" ".join(part)))
                    terms.append([signed_hash(w) for w in part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(windows, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                ["item", "window", "terms"],
            )

    columns = F.col(id_column).cast("string").alias("item"), utf8(text_column).alias("text")
    return benchmark.select(*columns).mapInArrow(run, "item string, window long, terms array<long>").distinct()


def _filter(terms: DataFrame):
    """A broadcast table of ``2**FILTER_BITS`` flags, set for the slots of the given terms."""
    slot = F.col("term").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int")
    flags = np.zeros(1 << FILTER_BITS, bool)
    flags[terms.select(slot.alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
    return terms.sparkSession.sparkContext.broadcast(flags)


def _known(flags) -> Memo:
    """Words to their hash, or to 0 if the filter rules them out."""

    def look(word):
        h = signed_hash(word)
        return h if flags[h & ((1 << FILTER_BITS) - 1)] else 0

    return Memo(look)


def _term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): occurrences over all texts, added up per task before the shuffle."""
    flags = _filter(terms)

    def run(batches):
        known = _known(flags.value)
        for batch in batches:
            counts = Counter()
            for text in values(batch.column("text")):
                counts.update(map(known.__getitem__, alnum_words(text or b"")))
            counts.pop(0, None)
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _anchors(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """(window, term, shift, first): each window's two rarest places."""
    places = windows.select("window", F.posexplode("terms").alias("shift", "term")).join(counts, "term", "left")
    ranked = places.groupBy("window").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shift", "term"))).alias("r")
    )
    # A window with a word that no text has can't occur.
    ranked = ranked.where(F.col("r")[0]["n"] > 0).select("window", F.col("r")[0].alias("a"), F.get("r", F.least(F.size("r") - 1, F.lit(1))).alias("b"))
    return ranked.select("window", F.inline(F.array(F.struct("a.term", "a.shift", F.lit(True).alias("first")), F.struct("b.term", "b.shift", F.lit(False).alias("first")))))


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(ka, kb, term, places): the index, one row per document and indexed term."""
    flags = _filter(terms)

    def run(batches):
        known = _known(flags.value)
        for batch in batches:
            rows, found, places = [], [], []
            for row, text in enumerate(values(batch.column("text"))):
                hashes = np.fromiter(map(known.__getitem__, words := alnum_words(text or b"")), np.int64, len(words))
                at = np.flatnonzero(hashes)
                if not len(at):
                    continue
                at = at[np.argsort(hashes[at], kind="stable")]
                cuts = np.flatnonzero(np.diff(hashes[at])) + 1
                for part in np.split(at, cuts):
                    rows.append(row)
                    found.append(hashes[part[0]])
                    places.append(part)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ka").take(pa.array(rows)), batch.column("kb").take(pa.array(rows)), pa.array(found, pa.int64()), pa.array(places, pa.list_(pa.int64()))],
                    ["ka", "kb", "term", "places"],
                )

    return docs.select("ka", "kb", "text").mapInArrow(run, "ka long, kb long, term long, places array<long>")


def _verify(docs: DataFrame, slop: int, id_type: str) -> DataFrame:
    """Compare the candidates with the words; count words and words inside an occurrence."""

    def near(hashes, start, terms):
        return not Counter(terms) - Counter(hashes[max(0, start - slop) : start + len(terms) + slop])

    def run(batches):
        hash_of = Memo(signed_hash)
        for batch in batches:
            sizes, hits, exact, close = [], [], [], []
            for text, found in zip(values(batch.column("text")), values(batch.column("found"))):
                words, whole, loose = alnum_words(text or b""), set(), set()
                hit = np.zeros(len(words), bool)
                hashes = [hash_of[w] for w in words] if found else []
                for c in found or []:
                    for start in c["starts"]:
                        if start >= 0 and hashes[start : start + len(c["terms"])] == c["terms"]:
                            hit[start : start + len(c["terms"])] = True
                            whole.add(c["window"])
                        elif slop and c["window"] not in loose and near(hashes, start, c["terms"]):
                            loose.add(c["window"])
                sizes.append(len(words))
                hits.append(int(hit.sum()))
                exact.append(sorted(whole))
                close.append(len(loose - whole))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("ka"), batch.column("kb"), pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()), pa.array(close, pa.int64()), pa.array(exact, pa.list_(pa.int64()))],
                ["id", "ka", "kb", "n_words", "n_hit", "n_near", "windows"],
            )

    return docs.mapInArrow(run, f"id {id_type}, ka long, kb long, n_words long, n_hit long, n_near long, windows array<long>")


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", length: int = 10, slop: int = 2,
) -> DataFrame:
    """(id, n_words, n_hit, n_near, items) per row of ``docs``.

    ``items``: sorted ids, as strings, of benchmark items of which ``length`` consecutive
    words (all of a shorter item) stand in the text. ``n_hit``: words inside such places.
    ``n_near``: further windows whose words all stand together in another order or with up
    to ``slop`` words between.

    NULL or wordless texts have no words and no hits, and such items match nothing; items
    without an id count for ``n_hit`` but are not listed. Repeated rows each get their own
    result, repeated items are listed once. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    docs = docs.withColumns({"ka": F.xxhash64("id"), "kb": F.xxhash64("text")})
    items = stored(_windows(benchmark, item_column, item_text_column, length), "benchmark-windows")
    windows = items.select("window", "terms").distinct()
    counts = _term_counts(docs, windows.select(F.explode("terms").alias("term")))
    anchors = stored(_anchors(windows, counts), "benchmark-anchors")
    postings = stored(_postings(docs, anchors.select("term")), "term-postings")

    starts = F.transform("places", lambda p: p - F.col("shift"))
    lists = postings.join(anchors, "term").groupBy("ka", "kb", "window").agg(
        F.max(F.when(F.col("first"), starts)).alias("a"), F.max(F.when(~F.col("first"), starts)).alias("b")
    )
    # One pass over both lists per distance: a word may stand in a text thousands of times.
    def at_distance(d: int) -> Column:
        return F.array_intersect("a", F.transform("b", lambda y: y + F.lit(d)))

    both = F.array_distinct(F.flatten(F.array(*map(at_distance, range(-slop, slop + 1)))))
    found = lists.select("ka", "kb", "window", both.alias("starts")).where(F.size("starts") > 0).join(windows, "window")
    found = found.groupBy("ka", "kb").agg(F.collect_list(F.struct("window", "terms", "starts")).alias("found"))
    verified = stored(
        _verify(docs.join(found, ["ka", "kb"], "left"), slop, docs.schema["id"].dataType.simpleString()),
        "benchmark-matches",
    )
    named = (
        verified.select("ka", "kb", F.explode("windows").alias("window"))
        .join(items.select("window", "item"), "window")
        .groupBy("ka", "kb").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return verified.join(named, ["ka", "kb"], "left").select(
        F.col("id").alias(id_column), "n_words", "n_hit", "n_near", F.coalesce("items", none).alias("items")
    )
