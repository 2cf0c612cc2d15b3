"""Extract jobs: land usable API responses in the raw zone, skip the rest, never fail the run.

Object names are derived from the request id and the run's batch date, so landing the
same request again rewrites the same object instead of adding a copy.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import MICROS_PER_DAY, batch_id_of
from landfall.session import work_dir
from landfall.sources import api, raw_zone
from landfall.sources.objects import Put, put
from landfall.sources.tables import RAW_ENVELOPES, read_table

log = logging.getLogger("landfall.extract")

EXTRACT_COLUMNS = ["request_id", "http_status", "outcome", "landed_key"]


def object_key_for(request_id: Column, batch_id: Column) -> Column:
    """Raw-zone name of a request's response: ``raw/batch_id=<date>/people-<hex id>.json``."""
    return F.concat(
        F.lit("raw/batch_id="), batch_id, F.lit("/people-"), F.lower(F.hex(request_id)), F.lit(".json")
    )


def extract(
    responses: DataFrame,
    zone_root: str,
    landed_at: Column | None = None,
    run: int | None = None,
    write: Put = put,
) -> DataFrame:
    """Land every usable response as an object of its own and report each request's outcome.

    Returns ``request_id, http_status, outcome, landed_key, reason`` where outcome is
    'landed', 'skipped' or 'failed' and reason says why a request did not land. An object that
    can't be written fails alone. Objects are grouped by the UTC date of ``landed_at``
    (default: the run's start, fixed once) and by ``run`` (default: the start in microseconds),
    so a run never touches what another one landed. Continuous callers pass the request time
    and their own ``run``; a replay then lands under the same keys.
    """
    # One landing time per run, fixed on the driver: recomputing the output gives the same keys.
    start = dt.datetime.now(dt.timezone.utc)
    if landed_at is None:
        landed_at = F.lit(start).cast("timestamp")
    if run is None:
        run = int(start.timestamp() * 1_000_000)
    reason = api.skip_reason(F.col("status"), F.col("body"))
    judged = responses.select(
        "request_id", "status", "body", reason.alias("reason"), landed_at.alias("landed_at")
    ).withColumn("batch_id", batch_id_of(F.col("landed_at")))
    key = F.when(F.col("reason").isNull(), object_key_for(F.col("request_id"), F.col("batch_id")))
    written = raw_zone.land_each(judged.withColumn("object_key", key), zone_root, run, write)
    log.info("extract landed responses under %s", zone_root)
    failed = F.col("error").isNotNull()
    return written.select(
        "request_id",
        F.col("status").alias("http_status"),
        F.when(F.col("reason").isNotNull(), "skipped").when(failed, "failed").otherwise("landed").alias("outcome"),
        F.when(~failed, F.col("object_key")).alias("landed_key"),
        F.coalesce("reason", F.concat(F.lit("write failed: "), "error")).alias("reason"),
    )


def live_ingest(
    spark: SparkSession,
    requests: DataFrame,
    zone_root: str,
    timeout: float = api.DEFAULT_TIMEOUT,
    max_parallel: int | None = None,
) -> DataFrame:
    """Pull fresh person batches from the live API on executors and land them.

    ``requests`` holds ``request_id, url``; at most ``max_parallel`` requests run at once.
    Returns each request's outcome as ``extract`` does.
    """
    responses = api.fetch(requests, api.http_transport, timeout, max_parallel)
    return extract(responses, zone_root)


def owed_extractions(fetches: DataFrame, first: str, last: str) -> DataFrame:
    """(run_date, run_id, missing) of the days in a period whose scheduled run landed too little.

    A run owes one object per first attempt, and a day without a run owes one.
    """
    period = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    days = fetches.sparkSession.range(1).select(period.alias("run_date"))
    days = days.withColumn("run_id", F.concat(F.lit("scheduled__"), F.col("run_date").cast("string"), F.lit("T00:00:00+00:00")))
    runs = fetches.groupBy("run_id").agg(F.count_if(F.col("attempt") == 1).alias("owed"), F.count("object_key").alias("stored"))
    missing = F.greatest(F.lit(1), F.coalesce("owed", F.lit(0))) - F.coalesce("stored", F.lit(0))
    return days.join(runs, "run_id", "left").select("run_date", "run_id", missing.alias("missing")).where("missing > 0")


def backfill(
    owed: DataFrame, zone_root: str, url: str, transport: api.Transport = api.http_transport, write: Put = put
) -> DataFrame:
    """Request each missing object of ``owed`` (see ``owed_extractions``) once and land it in its day's batch.

    Nothing that is stored already is touched. Returns ``run_date, missing, landed, failed,
    batch_objects``; why requests failed is logged in numbers per reason.
    """
    requests = owed.withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), "missing"))).withColumns({
        "request_id": F.date_format("run_date", "yyyyMMdd").cast("long") * 1_000_000 + F.col("n"), "url": F.lit(url),
    })
    day = F.timestamp_micros(F.unix_date(F.to_date((F.col("request_id") / 1_000_000).cast("long").cast("string"), "yyyyMMdd")).cast("long") * MICROS_PER_DAY)
    report = extract(api.fetch(requests, transport), zone_root, landed_at=day, write=write)
    for reason, n in report.where("reason is not null").groupBy("reason").count().collect():
        log.warning("backfill: %d objects not landed: %s", n, reason)
    landed = requests.select("request_id", "run_date").join(report, "request_id").groupBy("run_date").agg(
        F.count_if(F.col("outcome") == "landed").alias("landed")
    )
    batches = raw_zone.read_landed(owed.sparkSession, zone_root).groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_objects"))
    return (
        owed.select("run_date", "missing", F.date_format("run_date", "yyyyMMdd").alias("batch_id")).join(landed, "run_date").join(batches, "batch_id", "left")
        .select("run_date", "missing", "landed", (F.col("missing") - F.col("landed")).alias("failed"), F.coalesce("batch_objects", F.lit(0)).alias("batch_objects"))
    )


def land_and_verify(spark: SparkSession, objects: DataFrame, zone_root: str) -> DataFrame:
    """Land objects and prove they read back: per batch, objects landed and intact.

    The zone keeps texts as they are, so an intact body reads back character by character.
    Both sides are reduced to a digest before the join, so bodies are never shuffled.
    """

    def digest(body: Column) -> Column:
        return F.sha2(body.cast("binary"), 256)

    objects = objects.withColumn("batch_id", batch_id_of(F.col("landed_at")))
    raw_zone.land(objects, zone_root)
    back = raw_zone.read_landed(spark, zone_root).select("object_key", "batch_id", digest(F.col("body")).alias("got"))
    want = objects.select("object_key", digest(F.col("body")).alias("want"))
    joined = back.join(want, "object_key", "left")
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(F.col("got") == F.col("want")).alias("intact"),
    )


def land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every stored response with a body into a fresh zone and check the read-back."""
    zone = f"{work_dir(spark, 'land')}/raw"
    objects = read_table(spark, tables_dir, RAW_ENVELOPES).where(F.length("body") > 0)
    return land_and_verify(spark, objects, zone)
