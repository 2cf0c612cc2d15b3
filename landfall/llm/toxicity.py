"""Toxic passages: maximum-scoring segments over word log-odds.

Labelled texts give each word the log-odds of standing in a toxic text; copies of a text share
the weight of one, or their rare words would seem to say much. Words are judged
with the words that share their beginning: a rare form leans on a Dirichlet prior centred on
its stem. A linear-time scan then finds every maximal run of words whose scores add up to
more than chance. How high the runs of a clean text get by chance follows an extreme-value law in
its length; the law is fitted to the clean labelled texts, and a document's score says how the
sum of its runs compares with it.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.words import Memo, alnum_words, shingle_hashes, utf8
from landfall.session import stored

#: Lengths of the word beginnings that rare words lean on.
STEMS = (4, 5, 6)
#: Weight of the prior, in texts.
PRIOR = 3.0
#: What every word costs: only log-odds above it add to a passage.
COST = 2.0
#: About how many labelled texts the model learns from. With more labels, a hash of the ids picks
#: them, so labels can always be sent to the texts and no text is shuffled.
MOST_LABELS = 200_000


def _weighted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(id, toxic, weight): the labels, with near copies sharing a weight of 1.

    Copies are told by the smallest hash of their runs of three words.
    """

    def run(batches):
        hashes = Memo(xxhash.xxh64_intdigest)
        for batch in batches:
            least = []
            for text in batch.column("text").to_pylist():
                words = alnum_words(text or b"")
                runs = shingle_hashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), 3)
                least.append(int(runs[0].view(np.int64)) if len(runs) else 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(least, pa.int64())], ["id", "family"])

    kind = docs.schema["id"].dataType.simpleString()
    labelled = docs.join(F.broadcast(labels.select("id")), "id", "left_semi")
    found = stored(labelled.mapInArrow(run, f"id {kind}, family long").join(F.broadcast(labels), "id"), "label-families")
    sizes = found.groupBy("family", "toxic").agg((1 / F.count(F.lit(1))).alias("weight"))
    return stored(found.join(sizes, ["family", "toxic"]).groupBy("id", "toxic").agg(F.max("weight").alias("weight")), "label-weights")


def _bounded(labels: DataFrame, total: int, most: int) -> DataFrame:
    """All labels, or ``most`` of them in expectation."""
    if total <= most:
        return labels
    return labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.lit(most * (1 << 30) // total))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean): weight of the texts of each kind that contain the word."""

    def run(batches):
        for batch in batches:
            counts = defaultdict(float), defaultdict(float)
            for text, toxic, weight in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "weight"))):
                own = counts[0 if toxic else 1]
                for word in set(alnum_words(text or b"")):
                    own[word] += weight
            words = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array([w.decode("utf8", "replace") for w in words], pa.string())]
            columns += [pa.array([c.get(w, 0.0) for w in words], pa.float64()) for c in counts]
            yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "clean"])

    return labelled.mapInArrow(run, "word string, toxic double, clean double").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _forms(word: str) -> list[str]:
    """A word's stems, shortest first, then the word itself, marked by a blank."""
    return [*(word[:k] for k in STEMS if len(word) > k), word + " "]


def _model(words: DataFrame, odds: float) -> dict[str, tuple[float, float]]:
    """Counts of the word forms that matter: all of those that share their first letters with
    a form that speaks for toxicity. All other words score 0 log-odds.

    No such form is left out, as a rare clean word would then count as toxic as its stem. The
    model's size follows the words of the labelled texts, whose number is bounded."""
    stems = [F.when(F.length("word") > k, F.substring("word", 1, k)) for k in STEMS]
    form = F.explode(F.array_compact(F.array(*stems, F.concat("word", F.lit(" ")))))
    forms = words.select(form.alias("form"), F.substring("word", 1, STEMS[0]).alias("root"), "toxic", "clean")
    forms = stored(forms.groupBy("form", "root").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word-forms")
    speaks = (F.col("toxic") > 1) & (F.log(F.col("toxic") / (F.col("clean") + F.lit(0.1))) - math.log(odds) > COST)
    kept = forms.join(forms.where(speaks).select("root").distinct(), "root", "left_semi")
    rows = kept.select("form", "toxic", "clean").toArrow()
    return dict(zip(rows["form"].to_pylist(), zip(rows["toxic"].to_pylist(), rows["clean"].to_pylist())))


def word_score(word: str, model: dict[str, tuple[float, float]], odds: float) -> float:
    """Log-odds of a toxic text given the word, less the cost of a word.

    Each form counts without the texts of the next longer one, so no text counts twice.
    """
    share = odds / (1 + odds)
    counts = [model.get(form, (0, 0)) for form in _forms(word)]
    for (toxic, clean), (t, c) in zip(counts, [*counts[1:], (0, 0)]):
        toxic, clean = max(0, toxic - t), max(0, clean - c)
        share = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
    share = min(max(share, 1e-6), 1 - 1e-6)
    return math.log(share / (1 - share)) - math.log(odds) - COST


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (start, end, sum), in linear time (Ruzzo and Tompa, 1999)."""
    total, runs = 0.0, []  # of each run: start, end, sum before it, sum at its end
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start = i
        while runs:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= before:
                j -= 1
            if j < 0 or runs[j][3] >= total:
                break
            start, before = runs[j][0], runs[j][2]
            del runs[j:]
        runs.append((start, i + 1, before, total))
    return [(s, e, high - low) for s, e, low, high in runs]


def _passages(docs: DataFrame, model: dict, odds: float) -> DataFrame:
    """(id, n_words, passages): the maximal segments of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known = shared.value
        score = Memo(lambda w: word_score(w.decode("utf8", "replace"), known, odds))
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                scores = list(map(score.__getitem__, alnum_words(text or b"")))
                sizes.append(len(scores))
                runs = maximal_segments(scores) if scores and max(scores) > 0 else []
                found.append([{"start": s, "end": e, "score": v} for s, e, v in runs])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(found, kind)], ["id", "n_words", "passages"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_words long, passages array<struct<start: long, end: long, score: double>>")


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the label's log-odds, by Newton steps with a light ridge."""
    b, ones = np.zeros(2), np.stack([np.ones_like(x), x], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(ones @ b, -30, 30)))
        slope = ones.T @ (n * (y - p)) - 0.1 * b
        b = b + np.linalg.solve((ones * (n * p * (1 - p))[:, None]).T @ ones + 0.1 * np.eye(2), slope)
    return float(b[0]), float(b[1])


def toxic_passages(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
    most_labels: int = MOST_LABELS,
) -> DataFrame:
    """(id, n_words, passages, score) per row of ``docs``; learns from ``labels`` (id, 0 or 1),
    from about ``most_labels`` of them if there are more.

    ``passages``: word ranges (start, end exclusive, score) that a clean text of this length
    has with a probability under 1%. ``score``: probability, 0 to 1, that the text is toxic.

    NULL and wordless texts have no passages and the lowest score. Labels without id or
    value are ignored; an id with several labels is toxic if one of them says so. Without
    labels of both kinds every score is the share of toxic labels, or 0. Repeated rows
    repeat their result; other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic"))
    labels = labels.dropna().groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
    kinds = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    if not (toxic and clean):
        found = _passages(docs, {}, 1.0)
        return found.select(F.col("id").alias(id_column), "n_words", "passages", F.lit(1.0 if toxic else 0.0).alias("score"))
    labels = stored(_bounded(labels, toxic + clean, most_labels), "toxic-labels")
    weighted = _weighted(docs, labels)
    weights = {r["toxic"]: r["w"] for r in weighted.groupBy("toxic").agg(F.sum("weight").alias("w")).collect()}
    odds = weights.get(1, 1.0) / weights.get(0, 1.0)
    model = _model(_word_counts(docs.join(F.broadcast(weighted), "id").select("text", "toxic", "weight")), odds)
    found = stored(_passages(docs, model, odds).withColumn("sum", F.aggregate("passages.score", F.lit(0.0), lambda a, x: a + x)), "toxic-passages")

    # Chance of a run scoring s in n clean words: k * n * exp(-rate * s).
    judged = found.join(F.broadcast(labels), "id").select("toxic", "sum", "n_words")
    law = judged.where("toxic = 0").agg(
        F.sum(F.when(F.col("sum") > 0, 1).otherwise(0)).alias("hits"), F.sum("sum").alias("sum"), F.sum("n_words").alias("words")
    ).first()
    hits = (law["hits"] or 0) + 1
    rate, k = min(1.0, hits / ((law["sum"] or 0) + 1)), hits / ((law["words"] or 0) + 1)

    chances = F.lit(k) * F.greatest("n_words", F.lit(1))
    # A long text has more chances of a high run; a short one has one at least.
    rare = F.least(F.lit(rate) * F.col("sum") - F.log(F.greatest(chances, F.lit(1.0))), F.lit(40.0))
    bins = judged.groupBy("toxic", F.round(rare, 1).alias("x")).count().toPandas()
    a, b = _logistic(bins["x"].to_numpy(float), bins["toxic"].to_numpy(float), bins["count"].to_numpy(float))
    return found.select(
        F.col("id").alias(id_column), "n_words",
        F.filter("passages", lambda p: chances * F.exp(-F.lit(rate) * p["score"]) < 0.01).alias("passages"),
        (1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * rare)))).alias("score"),
    )
