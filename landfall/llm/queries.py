"""The text operators applied to the tables of a folder: one row of figures per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.conversations import formatted_paths, read_loss, read_turns
from landfall.llm.decontamination import benchmark_matches
from landfall.llm.jaccard_join import jaccard_components
from landfall.llm.licenses import STATEMENTS, license_matches
from landfall.llm.line_runs import without_repeated_lines
from landfall.llm.packing import packed_sequences
from landfall.llm.quality import quality_verdicts
from landfall.llm.resampling import resampled
from landfall.llm.secrets import with_secret_spans
from landfall.llm.tokens import token_counts
from landfall.llm.toxicity import toxic_passages
from landfall.llm.wavelet import read_shards, write_shards
from landfall.llm.whitening import on_grid, usable, whitened_vectors
from landfall.session import work_dir
from landfall.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items?"""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which license statements and texts does each document carry, and where?"""
    found = license_matches(read_table(spark, tables_dir, "documents"))
    short = [label for label, _ in STATEMENTS]
    found = found.withColumn("base", F.filter("places", lambda p: p["label"].isin(short)))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    found = quality_verdicts(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines", "quality.n_repeat_words",
        F.col("quality.hard").alias("base_failed"), "quality.kept", "quality.host_rate",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined by a similarity of 0.9 or more over their runs of three words."""
    return jaccard_components(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, then read every document's ids back from them."""
    path = work_dir(spark, "token-shards")
    write_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_shards(spark.read.parquet(path))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens has each document, and which are too long for 2,048?"""
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each piece of a document lie in the training sequences of 4,096 tokens?"""
    packed = packed_sequences(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    pieces = packed.select("sequence_id", "tokens", F.inline("pieces"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length",
        F.crc32(F.substring("tokens", 4 * F.col("offset") + 1, 4 * F.col("length"))).alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic? A third of the labels is held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    found = toxic_passages(read_table(spark, tables_dir, "documents"), labels)
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document hold passwords, keys and other secrets?"""
    found = with_secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back from the result.

    Each turn replies to the one before it, so every conversation is one path.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    replies = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text", F.lit(0.0).alias("score"))
    replies = replies.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))
    done = formatted_paths(replies).withColumns({"turns": read_turns(F.col("text")), "learned": read_loss(F.col("text"), F.col("loss"))})
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 uncorrelated components of every usable embedding, one row for each."""
    vectors = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    found = whitened_vectors(vectors.select("vec_id", on_grid(F.col("embedding")).alias("embedding")))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    return found.select("vec_id", "n", "deviation", "identity_error", pairs).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand in three documents or more."""
    found = without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their wording is like the benchmark's."""
    drawn = resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
