"""The load-attempt ledger: current state per raw object and attempts that look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Per object: attempts, any success, latest attempt state and latest error text."""
    order = F.struct(F.col("started_at"), F.col("attempt_id"))
    return attempts.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.col("state") == "succeeded").alias("succeeded"),
        F.max_by("state", order).alias("latest_state"),
        F.max_by("error", F.when(F.col("error").isNotNull(), order)).alias("last_error"),
    )


def load_state_by_object(envelopes: DataFrame, attempts: DataFrame) -> DataFrame:
    """State of every raw object: loaded, stuck, failed or pending, with its last error."""
    summary = attempt_summary(attempts)
    joined = envelopes.select("object_key").join(summary, "object_key", "left")
    state = (
        F.when(F.col("succeeded"), "loaded")
        .when(F.col("latest_state") == "running", "stuck")
        .when(F.col("attempts") > 0, "failed")
        .otherwise("pending")
    )
    return joined.select(
        "object_key",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        state.alias("state"),
        "last_error",
    )


def orphan_load_attempts(envelopes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts naming an object absent from the raw zone, or that never finished."""
    keys = envelopes.select("object_key", F.lit(True).alias("_present"))
    joined = attempts.join(keys, "object_key", "left")
    missing = F.col("_present").isNull()
    unfinished = F.col("finished_at").isNull()
    return joined.where(missing | unfinished).select(
        "attempt_id", "object_key", missing.alias("missing_object"), unfinished.alias("unfinished")
    )
