"""Structured Streaming jobs over the ingestion tables read as streams.

Every job takes a streaming DataFrame, a checkpoint folder and output folders, runs until
the available input is consumed (``availableNow``) and returns its result read back from
the output. Progress lives in the checkpoint, so a stopped job resumes where it stopped.

Sinks write each micro-batch under its own batch-id partition with dynamic overwrite:
when Spark replays a micro-batch after a failure, the replay replaces that partition
instead of adding to it, which makes ``foreachBatch`` effectively exactly-once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import contract
from landfall.functions.text import utc_date
from landfall.plans import extract as extract_plan
from landfall.plans import load as load_plan
from landfall.sources import api, warehouse

log = logging.getLogger("landfall.streaming")


def run_until_caught_up(writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Start a query on all available input, wait for it and surface its failure.

    ``state_partitions`` sets how many partitions a stateful query keeps its state in; it
    takes effect when a checkpoint is first started and is fixed from then on. The session
    setting is only changed while the query starts (the query copies it) and then restored.
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get("spark.sql.shuffle.partitions") if state_partitions else None
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if state_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    log.info("stream %s caught up after %s", checkpoint, query.lastProgress and query.lastProgress.get("batchId"))


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output under ``batch=<id>``, replacing a replayed batch."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .format(fmt)
        .save(root)
    )


# --- incremental load ------------------------------------------------------------------


def incremental_load(
    spark: SparkSession, envelopes: DataFrame, warehouse_root: str, checkpoint: str, name: str = "incremental"
) -> DataFrame:
    """Load raw objects as they arrive, each exactly once, into the four published tables.

    Each micro-batch is one load with id ``<name>-<batch id>``: refused objects go to the
    quarantine, the rest are published all-or-nothing, and the rows written per table are
    recorded per micro-batch. A replayed micro-batch reuses its load id and overwrites its
    own output, so no object is published twice.
    """

    def per_batch(df: DataFrame, batch_id: int) -> None:
        load_id = f"{name}-{batch_id:012d}"
        outcome = load_plan.load_envelopes(spark, df, warehouse_root, load_id)
        counts = spark.createDataFrame(
            [(t, outcome.publish.written[t]) for t in contract.PUBLISHED_TABLES], "table_name string, row_count long"
        )
        write_batch(counts, f"{warehouse_root}/_batch_counts", batch_id)

    run_until_caught_up(envelopes.writeStream.foreachBatch(per_batch), checkpoint)
    return load_plan.published_rows(spark, warehouse_root)


# --- envelope validation ---------------------------------------------------------------


def validate_stream(spark: SparkSession, envelopes: DataFrame, warehouse_root: str, checkpoint: str) -> DataFrame:
    """Validate objects as they land; valid ones are loaded, invalid ones go to the quarantine.

    Returns ``object_key, valid, reason`` of every object seen.
    """
    incremental_load(spark, envelopes, warehouse_root, checkpoint, "validated")
    passed = warehouse.committed(spark, warehouse_root).select("object_key", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    refused = warehouse.quarantined(spark, warehouse_root).select("object_key", F.lit(False).alias("valid"), "reason")
    return passed.unionByName(refused)


# --- extract and land ------------------------------------------------------------------


def extract_stream(
    spark: SparkSession,
    requests: DataFrame,
    transport: api.Transport,
    zone_root: str,
    out_root: str,
    checkpoint: str,
) -> DataFrame:
    """Issue requests as they appear in the log and land usable responses.

    Objects are named by request id and dated by the request's own time, so a replayed
    micro-batch, even on a later day, rewrites the same objects; each micro-batch lands
    into its own partition of the zone.
    """

    def per_batch(df: DataFrame, batch_id: int) -> None:
        responses = api.fetch(df, transport)
        timed = responses.join(df.select("request_id", "requested_at"), "request_id", "left")
        out = extract_plan.extract(timed, zone_root, landed_at=F.col("requested_at"), run=batch_id)
        write_batch(out, f"{out_root}/outcomes", batch_id)

    run_until_caught_up(requests.writeStream.foreachBatch(per_batch), checkpoint)
    return spark.read.schema(
        "request_id long, http_status int, outcome string, landed_key string, reason string, batch long"
    ).parquet(f"{out_root}/outcomes").select(*extract_plan.EXTRACT_COLUMNS)


# --- from request to tables ------------------------------------------------------------


def fetch_to_tables(
    spark: SparkSession, requests: DataFrame, transport: api.Transport, root: str, checkpoint: str, name: str = "fetched"
) -> DataFrame:
    """Issue requests as they appear in the log, land the responses and load or quarantine each.

    Everything a micro-batch writes below ``root`` (raw objects, loads, outcomes) carries the
    batch's own number, so a replay after a stop between any two writes replaces it. A response
    that can't be landed stops the stream, and the batch runs again when it restarts.

    Returns ``request_id, state, reason, row_count``: 'skipped', 'quarantined' or 'published'.
    """
    outcomes, tables = f"{root}/outcomes", f"{root}/warehouse"

    def per_batch(df: DataFrame, batch_id: int) -> None:
        responses = api.fetch(df, transport)
        timed = responses.join(df.select("request_id", "requested_at"), "request_id", "left")
        out = extract_plan.extract(timed, f"{root}/raw", landed_at=F.col("requested_at"), run=batch_id)
        if not out.where("outcome = 'failed'").isEmpty():
            raise RuntimeError(f"batch {batch_id}: responses could not be landed")
        landed = out.where("outcome = 'landed'").select("request_id", F.col("landed_key").alias("object_key"))
        load_plan.load_envelopes(spark, responses.join(landed, "request_id").select("object_key", "body"), tables, f"{name}-{batch_id:012d}")
        write_batch(out, outcomes, batch_id)

    run_until_caught_up(requests.writeStream.foreachBatch(per_batch), checkpoint)
    seen = spark.read.schema("request_id long, landed_key string, batch long").parquet(outcomes)
    loaded = warehouse.committed(spark, tables).select(F.col("object_key").alias("landed_key"), "rows")
    refused = warehouse.quarantined(spark, tables).select(F.col("object_key").alias("landed_key"), "reason")
    state = F.when(F.col("landed_key").isNull(), "skipped").when(F.col("reason").isNotNull(), "quarantined").otherwise("published")
    return seen.join(loaded, "landed_key", "left").join(refused, "landed_key", "left").select(
        "request_id", state.alias("state"), "reason", F.col("rows").alias("row_count")
    )


# --- windowed counts with watermarks ---------------------------------------------------


def _latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def fetch_health(
    spark: SparkSession,
    fetches: DataFrame,
    out_root: str,
    checkpoint: str,
) -> DataFrame:
    """Hourly requests and successes with event time ``requested_at``; late rows always count.

    Each micro-batch writes its own counts per window, and reading adds them up. A row may
    arrive any time after its window, and no window needs state between micro-batches. What
    is kept across restarts is the stream's progress and the counts already written.
    """
    ok = F.col("http_status").between(200, 299) & F.col("object_key").isNotNull()

    def per_batch(df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy(F.window("requested_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("ok")
        )
        write_batch(counts, out_root, batch_id)

    run_until_caught_up(fetches.writeStream.foreachBatch(per_batch), checkpoint)
    written = spark.read.schema("window_start timestamp, requests long, ok long, batch long").parquet(out_root)
    totals = written.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.sum("ok").alias("ok"))
    return totals.withColumn("failed", F.col("requests") - F.col("ok"))


def records_per_day(
    spark: SparkSession,
    records: DataFrame,
    out_root: str,
    checkpoint: str,
    lateness: str = "20 days",
    state_partitions: int | None = None,
) -> DataFrame:
    """Records and distinct objects per fetch day, with ingestion up to ``lateness`` late.

    Counts are kept per (day, object) in watermarked state, so distinct objects per day
    come from counting keys after the stream rather than from unbounded distinct state.
    """
    per_object = (
        records.withWatermark("fetched_at", lateness)
        .groupBy(F.window("fetched_at", "1 day"), "object_key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("window.start").alias("day_start"), "object_key", "rows")
    )
    run_until_caught_up(
        per_object.writeStream.outputMode("update").foreachBatch(lambda df, b: write_batch(df, out_root, b)),
        checkpoint,
        state_partitions,
    )
    emitted = spark.read.schema("day_start timestamp, object_key string, rows long, batch long").parquet(out_root)
    latest = _latest_per_key(emitted, ["day_start", "object_key"], ["rows"])
    return latest.groupBy(utc_date(F.col("day_start")).alias("day")).agg(
        F.sum("rows").alias("records"), F.count(F.lit(1)).alias("objects")
    )


# --- first sighting of each person -----------------------------------------------------

FIRST_SEEN_SCHEMA = "uuid string, object_key string, pos int, ingested_at timestamp, batch long"


def first_seen_people(spark: SparkSession, records: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Emit each person (uuid) once, at its earliest row the stream sees.

    The output itself is the set of seen persons, so it survives restarts. Each micro-batch
    reduces to one row per uuid before it is compared with the output of earlier ones; a
    replayed micro-batch doesn't see its own output and writes the same rows again.
    """

    def per_batch(df: DataFrame, batch_id: int) -> None:
        first = df.groupBy("uuid").agg(F.min(F.struct("ingested_at", "object_key", "pos")).alias("first"))
        first = first.select("uuid", "first.object_key", "first.pos", "first.ingested_at")
        if batch_id > 0:
            seen = spark.read.schema(FIRST_SEEN_SCHEMA).parquet(out_root).where(F.col("batch") < batch_id)
            first = first.join(seen.select("uuid"), "uuid", "left_anti")
        write_batch(first, out_root, batch_id)

    people = records.where(F.col("login.uuid").isNotNull()).select(
        F.col("login.uuid").alias("uuid"), "object_key", "pos", "ingested_at"
    )
    run_until_caught_up(people.writeStream.foreachBatch(per_batch), checkpoint)
    return spark.read.schema(FIRST_SEEN_SCHEMA).parquet(out_root).drop("batch")

