"""Upkeep of the raw zone and its match with the typed record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.decode import spread, valid_records, with_records
from landfall.operators.project import flatten_people
from landfall.operators.reconcile import compare_typed, without_replays
from landfall.operators.redact import redact
from landfall.session import stored, work_dir
from landfall.sources import raw_zone, versions
from landfall.sources.tables import API_FETCHES, PERSON_RECORDS, RAW_ENVELOPES, read_table


def redact_zone(envelopes: DataFrame, zone_root: str) -> DataFrame:
    """Write the raw objects without account secrets as a new zone.

    Bodies that are not JSON may hide secrets and are landed without text. Returns
    ``object_key, redacted`` of every object, ``redacted`` NULL for those bodies.
    """
    clean = stored(redact(envelopes), "redacted-objects")
    raw_zone.land(clean.withColumn("run", F.lit("redacted")), zone_root, ["batch_id", "run"])
    return clean.select("object_key", "redacted")


def redact_raw_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw object without the account secrets that no published table uses."""
    zone = f"{work_dir(spark, 'redacted')}/raw"
    counts = redact_zone(read_table(spark, tables_dir, RAW_ENVELOPES), zone)
    return raw_zone.read_landed(spark, zone).join(counts, "object_key").select("object_key", "body", "redacted")


def clean_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed record table after a rewrite without replayed loads and double writes."""
    table = f"{work_dir(spark, 'typed')}/person_records"
    versions.replace(without_replays(read_table(spark, tables_dir, PERSON_RECORDS)), table)
    return versions.read(spark, table).select(
        "object_key", "pos", "fetched_at", "ingested_at", F.col("login.uuid").alias("uuid"), F.col("login.username").alias("username"),
        "email", "phone", "cell", "nat",
    )


def raw_typed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw object: records missing from, surplus in or changed in the typed table."""
    return compare_typed(spread(read_table(spark, tables_dir, RAW_ENVELOPES)), read_table(spark, tables_dir, PERSON_RECORDS))


def retyped(envelopes: DataFrame, records: DataFrame, fetches: DataFrame) -> DataFrame:
    """The typed record table with every valid raw object typed anew; all other rows stay.

    ``fetched_at`` of an object is the latest of its old rows, else the time of its request,
    else its landing. New rows get the current time as ``ingested_at``.
    """
    valid = with_records(envelopes).where("_records is not null").select("object_key")
    known = records.groupBy("object_key").agg(F.max("fetched_at").alias("_known"))
    asked = fetches.select("request_id", "requested_at")
    objects = envelopes.select("object_key", "request_id", "landed_at").join(known, "object_key", "left").join(asked, "request_id", "left")
    times = objects.select("object_key", F.coalesce("_known", "requested_at", "landed_at").alias("fetched_at"))
    fresh = valid_records(envelopes).join(times, "object_key").withColumn("ingested_at", F.current_timestamp())
    return records.join(valid, "object_key", "left_anti").unionByName(fresh.select(*records.columns))


def retype_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed record table after bringing it into line with the raw zone."""
    table = f"{work_dir(spark, 'typed')}/person_records"
    raw, records, fetches = (read_table(spark, tables_dir, t) for t in (RAW_ENVELOPES, PERSON_RECORDS, API_FETCHES))
    versions.replace(retyped(spread(raw), records, fetches), table)
    return flatten_people(versions.read(spark, table), keep=["object_key", "pos", "fetched_at"])


# Reference result in DuckDB SQL over the tables registered as views by name.
RECORDS_WITHOUT_REPLAYS_SQL = """
WITH last AS (SELECT object_key, pos, max(ingested_at) AS ingested_at FROM person_records GROUP BY 1, 2),
kept AS (SELECT DISTINCT * FROM person_records SEMI JOIN last USING (object_key, pos, ingested_at))
SELECT object_key, pos, fetched_at, ingested_at, login.uuid AS uuid, login.username AS username, email, phone, cell, nat
FROM kept
"""
