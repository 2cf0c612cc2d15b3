"""Reports over the API request log (``api_fetches``) and its match with the raw zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import utc_date
from landfall.operators.approx import PERCENTILE_ACCURACY


def _ok(status: Column) -> Column:
    return status.between(200, 299)


def request_outcome(status: Column, object_key: Column) -> Column:
    """Class of one request: no_connection, client_error, server_error, not_landed, landed."""
    return (
        F.when(status.isNull(), "no_connection")
        .when(status.between(400, 499), "client_error")
        .when(status.between(500, 599), "server_error")
        .when(_ok(status) & object_key.isNull(), "not_landed")
        .when(_ok(status), "landed")
        .otherwise("other")
    )


def fetch_failure_summary(fetches: DataFrame) -> DataFrame:
    """Requests and mean duration per UTC day and outcome class."""
    return fetches.groupBy(
        utc_date(F.col("requested_at")).alias("day"),
        request_outcome(F.col("http_status"), F.col("object_key")).alias("outcome"),
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("elapsed_ms").cast("double").alias("avg_elapsed_ms"),
    )


def retry_outcomes(fetches: DataFrame) -> DataFrame:
    """Per scheduled run: requests, first tries, retries, failures, landings and time span."""
    failed = ~F.coalesce(_ok(F.col("http_status")), F.lit(False)) | F.col("object_key").isNull()
    return fetches.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempt") == 1).alias("first_tries"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(failed).alias("failed"),
        F.count("object_key").alias("landed"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def fetch_latency_percentiles(fetches: DataFrame) -> DataFrame:
    """Per UTC day: requests and approximate median and 95th percentile of duration."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (
        fetches.groupBy(utc_date(F.col("requested_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select("day", "requests", F.col("q")[0].cast("int").alias("p50_ms"), F.col("q")[1].cast("int").alias("p95_ms"))
    )


def landing_lag(envelopes: DataFrame, fetches: DataFrame) -> DataFrame:
    """Seconds from request to landing per landed object, flagging those over a day.

    When several log rows share a request id, the one naming the same object wins, else
    the latest request; chosen with one max-aggregate per object after the join.
    """
    env = envelopes.where(F.col("request_id").isNotNull()).select(
        "object_key", "request_id", "landed_at"
    )
    log = fetches.where(F.col("request_id").isNotNull()).select(
        "request_id", F.col("object_key").alias("log_key"), "requested_at"
    )
    joined = env.join(log, "request_id")
    rank = F.struct(
        (F.coalesce(F.col("log_key") == F.col("object_key"), F.lit(False))).alias("same"),
        F.col("requested_at").alias("requested_at"),
    )
    best = joined.groupBy("object_key", "request_id", "landed_at").agg(F.max(rank).alias("m"))
    lag = (F.unix_micros("landed_at") - F.unix_micros(F.col("m.requested_at"))) / F.lit(1e6)
    return best.select(
        "object_key",
        "request_id",
        lag.cast("double").alias("lag_seconds"),
        (lag > 86400).alias("late"),
    )


def fetch_land_reconciliation(fetches: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Keys landed as logged ('both'), logged but missing ('log_only'), or unlogged ('zone_only').

    A tagged union and one aggregate per key rather than a full outer join.
    """
    log = fetches.where(F.col("object_key").isNotNull()).select(
        "object_key",
        F.col("requested_at"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(True).alias("in_log"),
        F.lit(False).alias("in_zone"),
    )
    zone = envelopes.select(
        "object_key",
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.col("landed_at"),
        F.lit(False).alias("in_log"),
        F.lit(True).alias("in_zone"),
    )
    agg = log.unionByName(zone).groupBy("object_key").agg(
        F.max("requested_at").alias("requested_at"),
        F.max("landed_at").alias("landed_at"),
        F.bool_or("in_log").alias("in_log"),
        F.bool_or("in_zone").alias("in_zone"),
    )
    state = F.when(F.col("in_log") & F.col("in_zone"), "both").when(F.col("in_log"), "log_only").otherwise("zone_only")
    return agg.select("object_key", state.alias("state"), "requested_at", "landed_at")


def run_delivery(fetches: DataFrame, attempts: DataFrame, records: DataFrame) -> DataFrame:
    """Per scheduled run: how many of its people reached the typed table, when, and where they were lost.

    A run owes one object per first try. An object counts as loaded once it has typed records
    or, as it may be empty, a load attempt that succeeded. Records are counted by object and
    position, so replays count once. ``lost_at`` is the first step that fell short: ``extract``,
    ``load`` or NULL; ``ready_at`` is when the last record of a complete run first arrived.
    """
    arrived = records.groupBy("object_key", "pos").agg(F.min("ingested_at").alias("at"))
    typed = arrived.groupBy("object_key").agg(F.count(F.lit(1)).alias("people"), F.max("at").alias("ready_at"))
    done = attempts.where("state = 'succeeded'").select("object_key", F.lit(True).alias("done")).distinct()
    objects = fetches.groupBy("run_id", "object_key").agg(F.count_if(F.col("attempt") == 1).alias("tries"))
    loaded = F.col("people").isNotNull() | F.col("done").isNotNull()
    runs = objects.join(typed, "object_key", "left").join(done, "object_key", "left").groupBy("run_id").agg(
        F.greatest(F.sum("tries"), F.lit(1)).alias("owed"),
        F.count("object_key").alias("landed"),
        F.count_if(loaded).alias("loaded"),
        F.coalesce(F.sum("people"), F.lit(0)).alias("people"),
        F.max("ready_at").alias("ready_at"),
    )
    lost_at = F.when(F.col("landed") < F.col("owed"), "extract").when(F.col("loaded") < F.col("landed"), "load")
    return runs.withColumn("lost_at", lost_at).select(
        "run_id", "owed", "landed", "loaded", "people", "lost_at", F.when(F.col("lost_at").isNull(), F.col("ready_at")).alias("ready_at")
    )
