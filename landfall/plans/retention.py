"""Data that must not be kept: persons who asked for erasure and raw objects past their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import contract
from landfall.functions.text import utc_date
from landfall.operators import redact
from landfall.operators.decode import spread, validate_envelopes
from landfall.operators.reconcile import SOURCE, compare_typed
from landfall.plans.load import load_envelopes
from landfall.session import stored, work_dir
from landfall.sources import raw_zone, versions, warehouse
from landfall.sources.tables import PERSON_RECORDS, RAW_ENVELOPES, read_table


def erase(
    spark: SparkSession, envelopes: DataFrame, records: DataFrame, accounts: DataFrame, uuids: DataFrame,
    zone_root: str, typed_root: str, warehouse_root: str,
) -> DataFrame:
    """Empty every record of the persons named by ``uuids.uuid``, wherever it is stored.

    ``accounts`` comes from ``redact.find_accounts(envelopes)``. The raw objects are landed anew
    at ``zone_root``, the typed table is replaced at ``typed_root``, and the published tables at
    ``warehouse_root`` lose the values of the same records. Rows and positions stay. A raw body
    that is not JSON may hide persons and is landed without text.

    Returns ``object_key, body, raw_erased, typed_erased`` per object of either table.
    """
    uuids = uuids.where("uuid is not null").select("uuid").distinct()
    found = accounts.where("accounts is not null").select("object_key", F.explode("accounts").alias("a")).select("object_key", "a.*")
    hits = stored(found.join(uuids, "uuid", "left_semi").select("object_key", "pos", "start", "end").distinct(), "raw-records-to-erase")
    spans = hits.groupBy("object_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    readable = accounts.where("accounts is not null").select("object_key")
    spans = readable.join(spans, "object_key", "left").withColumn("spans", F.coalesce("spans", none))
    clean = stored(redact.without_records(envelopes, spans), "erased-objects")
    raw_zone.land(clean.withColumn("run", F.lit("erased")), zone_root, ["batch_id", "run"])

    marked = records.join(uuids.select(F.col("uuid").alias("_uuid")), F.col("login.uuid") == F.col("_uuid"), "left")
    person = {f.name: F.when(F.col("_uuid").isNull(), F.col(f.name)) for f in contract.PERSON_SCHEMA.fields}
    versions.replace(marked.withColumns(person).drop("_uuid"), typed_root)
    typed = stored(marked.where("_uuid is not null").groupBy(*SOURCE).agg(F.count(F.lit(1)).alias("n")), "typed-records-to-erase")

    # Published rows stem from the raw object; the typed table tells about objects long gone.
    published = hits.select(*SOURCE).unionByName(typed.join(readable, "object_key", "left_anti").select(*SOURCE))
    warehouse.empty_records(spark, warehouse_root, published)

    counts = records.select("object_key").distinct().join(typed.groupBy("object_key").agg(F.sum("n").alias("typed_erased")), "object_key", "left")
    landed = raw_zone.read_landed(spark, zone_root).select("object_key", "body")
    objects = landed.join(clean.select("object_key", F.col("erased").alias("raw_erased")), "object_key")
    return objects.join(counts, "object_key", "full").select("object_key", "body", "raw_erased", F.coalesce("typed_erased", F.lit(0)).alias("typed_erased"))


def erase_persons(spark: SparkSession, tables_dir: str, ending: str = "0") -> DataFrame:
    """Raw zone, typed table and published tables without the persons whose uuid ends in ``ending``."""
    root = work_dir(spark, "erasure")
    envelopes, records = (read_table(spark, tables_dir, t) for t in (RAW_ENVELOPES, PERSON_RECORDS))
    load_envelopes(spark, envelopes, f"{root}/warehouse", "full")
    accounts = stored(redact.find_accounts(spread(envelopes)), "raw-accounts")
    known = accounts.select(F.explode("accounts.uuid").alias("uuid")).unionByName(records.select(F.col("login.uuid").alias("uuid")))
    uuids = stored(known.where(F.col("uuid").endswith(ending)).distinct(), "persons-to-erase")
    return erase(spark, envelopes, records, accounts, uuids, f"{root}/raw", f"{root}/person_records", f"{root}/warehouse")


def expire(spark: SparkSession, zone_root: str, records: DataFrame, run_date: dt.date, days: int) -> DataFrame:
    """Delete raw objects that landed over ``days`` days before ``run_date`` and are typed in full.

    Old objects stay, as ``held``, while they are invalid or any of their records is missing
    from or changed in ``records``. Returns ``object_key, landed_at, state`` of every object that
    the zone holds or ever deleted: ``kept``, ``held`` or ``deleted``.
    """
    objects = raw_zone.read_landed(spark, zone_root)
    old = utc_date(F.col("landed_at")) < F.lit(run_date - dt.timedelta(days))
    due = spread(objects.where(old).select("object_key", "body"))
    typed = compare_typed(due, records).where("missing = 0 and changed = 0")
    done = stored(validate_envelopes(due).where("valid").join(typed, "object_key", "left_semi").select("object_key"), "expired-objects")
    raw_zone.delete(spark, zone_root, done)
    left = raw_zone.read_landed(spark, zone_root).select("object_key", "landed_at", F.when(old, "held").otherwise("kept").alias("state"))
    return left.unionByName(raw_zone.deleted(spark, zone_root).withColumn("state", F.lit("deleted")))


def expire_raw_objects(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2026, 7, 1), days: int = 90) -> DataFrame:
    """State of every raw object after expired ones were deleted from a zone that holds them all."""
    zone = f"{work_dir(spark, 'expiry')}/raw"
    raw_zone.land(read_table(spark, tables_dir, RAW_ENVELOPES).withColumn("run", F.lit("landed")), zone, ["batch_id", "run"])
    return expire(spark, zone, read_table(spark, tables_dir, PERSON_RECORDS), run_date, days)
