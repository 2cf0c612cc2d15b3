"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, tables_dir) over all documents that the stage before
it kept. ``run`` writes every stage's result as Parquet in the shared checkpoint folder and
reads it back as the next one's input, so a restart or a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontamination import benchmark_matches
from landfall.llm.jaccard_join import jaccard_components
from landfall.llm.packing import packed_sequences
from landfall.llm.quality import quality_verdicts
from landfall.llm.queries import tokenizer_file
from landfall.llm.secrets import masked, with_secret_spans
from landfall.session import stored
from landfall.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` begins with it."""
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break the quality rules of their host."""
    name = unused(docs, "quality")
    return quality_verdicts(docs, name=name).where(F.col(f"{name}.kept")).select(*docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` and a column that tells documents apart by id and text, as ids can be missing or
    repeated. Keys order by id, those without one last."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.withColumn(unused(docs, "key"), key)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents joined by near-duplicate texts, keep the one with the smallest id.

    One without an id stays only if its whole group has none. Rows that repeat both id and text
    are one document; rows that share just the id are judged each by its own text.
    """
    docs, columns, key = with_key(docs), docs.columns, unused(docs, "key")
    groups = stored(jaccard_components(docs.select(key, "text"), id_column=key), "near-duplicate-groups")
    # Stored, so that Spark sees when the keys are few enough to broadcast and texts stay put.
    dropped = stored(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(), "dropped-documents")
    kept = docs.join(dropped, key, "left_anti")
    repeated = groups.where(F.col(key) == F.col("component_id")).groupBy(key).count().where("count > 1").select(key)
    repeated = stored(repeated, "repeated-documents")
    if repeated.isEmpty():
        return kept.select(*columns)
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return kept.join(repeated, key, "left_anti").select(*columns).unionByName(once.select(*columns))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Clean rows stay, also if they share their id, or the lack of one, with a dropped document.
    """
    docs, columns, key = with_key(docs), docs.columns, unused(docs, "key")
    found = benchmark_matches(docs.select(key, "text"), read_table(spark, tables_dir, "benchmark"), id_column=key)
    dropped = stored(found.where("n_hit > 0").select(key).distinct(), "dropped-documents")
    return docs.join(dropped, key, "left_anti").select(*columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets inside the texts."""
    name = unused(docs, "spans")
    clean = with_secret_spans(docs, name=name).withColumn("text", masked(F.col("text"), F.col(name)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4,096 tokens."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one makes."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
