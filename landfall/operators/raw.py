"""Reports over the raw zone: size per batch, byte-identical copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.text import batch_id_of


def raw_zone_inventory(envelopes: DataFrame) -> DataFrame:
    """Per batch date: objects, UTF-8 bytes, records in results arrays, unparsable bodies."""
    body = F.col("body")
    parsed = envelopes.withColumn("_json", J.is_json(body)).withColumn("_n", F.when(F.col("_json"), F.size(J.results_objects(body))))
    return parsed.groupBy(batch_id_of(F.col("landed_at")).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(F.octet_length("body")).cast("long").alias("bytes"),
        F.coalesce(F.sum("_n"), F.lit(0).cast("long")).alias("records"),
        F.count_if(~F.col("_json")).alias("unparsable"),
    )


def duplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Groups of byte-identical bodies: first (smallest) key, copies and latest landing.

    Bodies are grouped by their SHA-256 digest and byte length, so the shuffle carries
    40 bytes per object instead of the body itself.
    """
    digest = F.sha2(F.col("body").cast("binary"), 256)
    return (
        envelopes.groupBy(digest.alias("_sha"), F.octet_length("body").alias("_len"))
        .agg(
            F.min("object_key").alias("first_key"),
            F.count(F.lit(1)).alias("copies"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
        .select("first_key", "copies", "last_landed_at")
    )
