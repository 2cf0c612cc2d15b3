"""Draw documents whose wording is like a target's, by importance of their hashed n-grams.

Words and pairs of words fall into buckets. A bucket's gain is the log ratio of its share in the
target to its share in the documents; a document's weight is its mean gain. Random Gumbel noise
on the weights turns taking the highest scores into sampling without replacement in proportion
to the importance, in one pass and the same on every run.

Inside a task, Arrow kernels split the texts into words and number the distinct ones. Pairs are
formed from these numbers, and only distinct words and pairs are hashed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import stored

#: What separates words: ASCII other than digits and lower-case letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text worked on at once, unless one text is longer.
SLICE_BYTES = 1 << 24


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=0))
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, bucket of each feature, text of each feature)."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), GAPS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    coded = pc.dictionary_encode(pc.filter(words, real))
    owner = pc.filter(owner, real).to_numpy()
    index = coded.indices.to_numpy().astype(np.int64)
    vocabulary = [w.encode() for w in coded.dictionary.to_pylist()]
    hashes = [zlib.crc32(w) for w in vocabulary]
    single = np.array(hashes, np.int64)[index] if len(index) else index

    pairs = pc.dictionary_encode(pa.array((index[:-1] * len(vocabulary) + index[1:])[owner[:-1] == owner[1:]]))
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(vocabulary), 1))
    # The checksum of "a b" goes on from that of "a".
    joined = [zlib.crc32(b" " + vocabulary[b], hashes[a]) for a, b in zip(first.tolist(), second.tolist())]
    double = pc.take(pa.array(joined, pa.int64()), pairs.indices).to_numpy()
    owners = np.concatenate([owner, owner[1:][owner[:-1] == owner[1:]]])
    return np.bincount(owner, minlength=len(texts)), np.concatenate([single, double]) % buckets, owners


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket?"""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in _slices(batches):
            total += np.bincount(_features(part.column("text"), buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["bucket", "n"])

    counted = texts.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counted["bucket"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return out


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, n_words, n_features, weight) per row: the floored mean gain of its features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, bucket, owner = _features(part.column("text"), len(gains))
            order = np.argsort(owner, kind="stable")
            ends = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
            n = words + np.maximum(words - 1, 0)
            stops = np.cumsum(n)
            total = ends[stops] - ends[stops - n]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))], ["id", "n_words", "n_features", "weight"]
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampled(
    docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7,
) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) per row of ``docs``.

    ``rank`` numbers the drawn documents by falling score, ties by smaller id: ``percent`` of
    those with ``least_words`` words or more. It is NULL for all others.

    NULL and empty texts have no features and a weight of 0. Rows without an id share their
    noise and come first among ties; repeated rows are drawn each by itself. Other columns are
    ignored. An empty target favours no bucket that is rare in the documents over another;
    an empty table gives an empty result.
    """
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    own = bucket_counts(given.select("text"), buckets)
    wanted = bucket_counts(target.select(F.col(text_column).cast("string").alias("text")), buckets)
    ratio = (wanted + 1) * float(own.sum() + buckets) / ((own + 1) * float(wanted.sum() + buckets))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)
    scored = weights(given, gains).withColumn("score", F.col("weight") + gumbel(F.col("id"), seed))
    scored = stored(scored, "resampling-scores")

    # Scores are whole numbers within a few ten thousands, so their counts make a small table.
    enough = F.col("n_words") >= least_words
    counts = scored.where(enough).groupBy("score").count()
    before = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    drawn = F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100)
    starts = counts.select("score", before.alias("before"), drawn.alias("drawn")).where("before < drawn")
    place = F.row_number().over(Window.partitionBy("score", enough).orderBy("id", "n_features"))
    ranked = scored.join(F.broadcast(starts), "score", "left").withColumn("rank", F.when(enough, F.col("before") + place))
    return ranked.select(
        F.col("id").alias(id_column), "n_words", "n_features", "weight", "score",
        F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"),
    )
