"""Remove lines that many documents repeat, keeping each in the last document that holds it.

An index of line keys grows batch by batch. Its runs are bucketed and sorted by key, and a key
stands in one run only: a new batch is merged against the runs, keys found in none become the
batch's own run, and for the others just the batch's small counts are noted. Once a level holds
enough runs they are merged into one of the next level, so a batch always meets few runs, none
of which is shuffled or sorted again.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import discard, stored, work_dir

BLANKS = " \t\n\x0b\f\r"
KEY = ["k1", "k2"]
#: At most so many lines are held by more than this fraction of all (line, document) pairs,
#: so the table of the most repeated lines can be broadcast whatever the input.
HOT_LINES = 50_000


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # For ASCII text the fast general function does the same.
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def key_holders(docs: DataFrame, least_length: int) -> DataFrame:
    """(k1, k2, id, places) per line key and document of ``docs`` (id, t, lines)."""
    lines = docs.select("id", "t", F.posexplode("lines").alias("pos", "line")).select("id", "t", "pos", line_key(F.col("line")).alias("line"))
    keys = lines.where(F.length("line") >= least_length).select(
        F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2"), "id", F.struct("t", "pos").alias("place")
    )
    return keys.groupBy(*KEY, "id").agg(F.collect_list("place").alias("places"))


class LineRuns:
    """Line keys of all batches so far: (k1, k2, docs, last) in levelled sorted runs.

    ``docs`` counts the documents of the batch that brought the key, ``last`` is their largest id.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4, buckets: int | None = None):
        self.spark = spark
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.levels: list[list[str]] = [[]]
        self.repeats: list[DataFrame] = []
        self._made = 0

    def _write(self, keys: DataFrame) -> str:
        self._made += 1
        name = f"{self.name}_{self._made}"
        dealt = keys.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
        dealt.option("path", work_dir(self.spark, "line-run")).format("parquet").saveAsTable(name)
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, holders: DataFrame) -> None:
        """Add a new batch of ``key_holders``. Its documents must not have been added before."""
        own = stored(holders.groupBy(*KEY).agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last")), "line-batch")
        fresh = reduce(lambda new, run: new.join(run, KEY, "left_anti"), self.runs(), own)
        name = self._write(fresh)
        if self.runs():
            self.repeats.append(stored(own.join(self.spark.table(name), KEY, "left_anti"), "line-repeats"))
        self.levels[0].append(name)
        discard(own)
        self._compact()

    def _compact(self) -> None:
        """Merge the runs of every full level into one run of the next. Their keys are disjoint."""
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                merged = self._write(reduce(DataFrame.unionByName, map(self.spark.table, level)))
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(merged)
                self._drop(level)
                self.levels[depth] = []

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def repeated(self, least_docs: int) -> DataFrame:
        """(k1, k2, docs, last) of the keys in ``least_docs`` documents or more, over all batches."""
        runs = self.runs()
        if self.repeats:
            later = reduce(DataFrame.unionByName, self.repeats).groupBy(*KEY)
            later = later.agg(F.sum("docs").alias("more"), F.max("last").alias("newer"))
            total = F.col("docs") + F.coalesce("more", F.lit(0))
            runs = [
                run.join(later, KEY, "left").select(*KEY, total.alias("docs"), F.greatest("last", "newer").alias("last"))
                for run in runs
            ]
        return reduce(DataFrame.unionByName, runs).where(F.col("docs") >= least_docs)

    def close(self) -> None:
        """Forget the runs."""
        for level in self.levels:
            self._drop(level)
        self.levels = [[]]
        discard(*self.repeats)
        self.repeats = []


def without_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = 20, least_docs: int = 3, batches: int = 4
) -> DataFrame:
    """(id, text, n_lines, n_dropped) per row of ``docs``.

    Lines whose key (see ``line_key``) has ``least_length`` characters and stands in
    ``least_docs`` documents or more go, except in the document with the largest id. There all
    of them stay. The documents enter the index in ``batches`` parts, as they would day by day.

    NULL and empty texts are one empty line. Rows that share an id are one document, and so
    are those without an id, which comes before all others. Repeated rows stay repeated. Other
    columns are ignored; an empty table gives an empty result.
    """
    lines = F.split(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "\n")
    given = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("t"), lines.alias("lines"))
    holders = stored(key_holders(given, least_length).withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))), "line-holders")
    index = LineRuns(docs.sparkSession)
    for batch in range(batches):
        index.add(holders.where(F.col("batch") == batch).drop("batch"))
    repeated = stored(index.repeated(least_docs), "repeated-lines")
    index.close()

    is_hot = F.col("docs") * HOT_LINES > holders.count()
    held = holders.join(F.broadcast(repeated.where(is_hot).select(*KEY, F.struct("last").alias("hot"))), KEY, "left")
    cold = held.where("hot is null").join(repeated.where(~is_hot), KEY).select("id", "places", "last")
    hot = held.where("hot is not null").select("id", "places", "hot.last")
    dropped = hot.unionByName(cold).where(~F.col("id").eqNullSafe(F.col("last"))).select("id", F.inline("places"))
    dropped = stored(dropped.groupBy("id", "t").agg(F.collect_set("pos").alias("dropped")), "dropped-lines")
    discard(holders, repeated)

    there = given["id"].eqNullSafe(dropped["id"]) & given["t"].eqNullSafe(dropped["t"])
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    return given.join(dropped, there, "left").select(
        given["id"].alias(id_column), F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"),
    )
