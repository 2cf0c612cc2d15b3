"""The raw zone: landing API responses and reading them back.

Two layouts are supported:

* the **landed dataset** written by this library: JSON lines partitioned by ``batch_id``
  (UTC date yyyyMMdd), one line per landed object holding its ``object_key`` and its body
  as a JSON string, so any body (pretty-printed, broken, empty) reads back byte for byte;
* an **object store** of one file per response, named by object key, as older producers
  wrote it (``raw_data/people_data<local time>.json``) or newer ones
  (``raw/batch_id=YYYYMMDD/people-<hex>.json``).

Landing overwrites only the partitions it writes. Runs land under a ``run`` partition of their
own: a retried run replaces what it landed itself and never an object of another run.

Runs of a batch can be replaced together by one new run that holds the same objects in fewer
files. Readers see the old runs until a small note under ``_replaced`` names them, and the new
one from then on; the note is a single file, so it is there or not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.text import batch_id_of
from landfall.session import stored
from landfall.sources.objects import Put, list_files, put, read_files, write_each

# Spark writes only milliseconds into JSON unless told otherwise.
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LANDED_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("batch_id", T.StringType()),
])


def land(objects: DataFrame, zone_root: str, partition_by: list[str] | None = None) -> None:
    """Write objects (``object_key, request_id, landed_at, body`` and ``batch_id``) to the zone.

    ``batch_id`` is derived from ``landed_at`` when absent. Only the partitions present in
    ``objects`` are replaced (dynamic partition overwrite).
    """
    if "batch_id" not in objects.columns:
        objects = objects.withColumn("batch_id", batch_id_of(F.col("landed_at")))
    cols = [c for c in ["object_key", "request_id", "landed_at", "body"] if c in objects.columns]
    parts = partition_by or ["batch_id"]
    (
        objects.select(*cols, *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", _MICROS)
        .partitionBy(*parts)
        .json(zone_root)
    )


def land_each(objects: DataFrame, zone_root: str, run: int, write: Put = put) -> DataFrame:
    """Land each row that has an ``object_key`` as a file of its own; a failure stops no other.

    Returns the columns without ``body`` and with ``error``, the reason a file is missing.
    """
    name = F.element_at(F.split("object_key", "/"), -1)
    path = F.concat(F.lit(f"{zone_root.rstrip('/')}/batch_id="), "batch_id", F.lit(f"/run={run}/"), name)
    line = F.to_json(F.struct("object_key", "request_id", "landed_at", "body"), {"timestampFormat": _MICROS})
    return write_each(objects.withColumns({"_path": path, "_line": line}).drop("body"), "_path", "_line", write)


def exists(spark: SparkSession, zone_root: str) -> bool:
    """Has anything landed in this zone yet?"""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(zone_root)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


REPLACED = "_replaced"
DELETED = "_deleted"
REPLACED_SCHEMA = "batch_id string, run string, by string"
DELETED_SCHEMA = "object_key string, landed_at timestamp, by string"


def read_runs(spark: SparkSession, zone_root: str) -> DataFrame:
    """Landed objects with their ``run`` and ``file``, without runs that another one replaced."""
    schema = T.StructType([*LANDED_SCHEMA.fields, T.StructField("run", T.StringType())])
    # Zones whose batches are not split into runs have no such column: one nameless run.
    landed = spark.read.schema(schema).json(zone_root).withColumn("file", F.col("_metadata.file_path"))
    if not exists(spark, f"{zone_root.rstrip('/')}/{REPLACED}"):
        return landed.where(~is_packed(F.col("run")))
    notes = spark.read.schema(REPLACED_SCHEMA).json(f"{zone_root.rstrip('/')}/{REPLACED}")
    gone = notes.select("batch_id", F.coalesce("run", F.lit("")).alias("_run"))
    made = notes.select("batch_id", "by").distinct().withColumn("_noted", F.lit(True))
    # Runs made to replace others are named packed-<id>-<file>, and noted as packed-<id>.
    landed = landed.withColumns({"_run": F.coalesce("run", F.lit("")), "by": F.substring_index("run", "-", 2)})
    known = landed.join(made, ["batch_id", "by"], "left").where(~is_packed(F.col("run")) | F.col("_noted"))
    return known.join(gone, ["batch_id", "_run"], "left_anti").drop("_run", "by", "_noted")


def is_packed(run: Column) -> Column:
    """Was this run made to replace others? It counts only once it is noted."""
    return F.coalesce(run.startswith("packed-"), F.lit(False))


def read_landed(spark: SparkSession, zone_root: str, batch_ids: list[str] | None = None) -> DataFrame:
    """Landed objects: ``object_key, request_id, landed_at, body, batch_id``.

    The declared schema avoids inference; a ``batch_id`` filter prunes partitions.
    """
    df = read_runs(spark, zone_root).select(*LANDED_SCHEMA.names)
    if batch_ids is not None:
        df = df.where(F.col("batch_id").isin(batch_ids))
    return df


def pack(spark: SparkSession, zone_root: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite batches of many small files into files of about ``target_bytes`` of body text.

    A batch of B bytes gets B / ``target_bytes`` files, rounded up; one that has no more than
    that already stays as it is, so packing again changes nothing. The new files are read back
    and compared object by object count and content digest before a batch is switched to them.
    Files that were replaced are no longer read, and are left for the store's own clean-up.

    The zone's batches must be split into runs (see ``land``). Returns ``batch_id, files, target``
    of the batches that were packed.
    """
    root = zone_root.rstrip("/")
    content = F.xxhash64("object_key", "request_id", "landed_at", "body", F.col("body").isNull()).cast("decimal(38,0)")
    totals = [F.count(F.lit(1)).alias("objects"), F.sum(content).alias("digest")]
    wanted = F.greatest(F.lit(1), F.ceil(F.sum(F.octet_length("body")) / F.lit(target_bytes))).cast("int")
    before = read_runs(spark, root).groupBy("batch_id").agg(F.count_distinct("file").alias("files"), wanted.alias("target"), *totals)
    before = stored(before.where("files > target"), "batches-to-pack")
    if before.isEmpty():
        return before.select("batch_id", "files", "target")
    run = f"packed-{uuid.uuid4().hex}"
    objects = read_runs(spark, root).join(before.select("batch_id", "target"), "batch_id")
    runs = stored(objects.select("batch_id", "run").distinct(), "packed-runs")
    part = F.pmod(F.xxhash64("object_key"), F.col("target"))
    land(objects.withColumn("run", F.concat(F.lit(f"{run}-"), part)).repartition("batch_id", "run"), root, ["batch_id", "run"])

    after = spark.read.schema(T.StructType([*LANDED_SCHEMA.fields, T.StructField("run", T.StringType())])).json(root)
    after = after.where(F.col("run").startswith(f"{run}-")).groupBy("batch_id").agg(*totals)
    whole = before.join(after, ["batch_id", "objects", "digest"], "left_semi").select("batch_id")
    noted = runs.join(whole, "batch_id").withColumn("by", F.lit(run))
    noted.coalesce(1).write.mode("append").json(f"{root}/{REPLACED}")
    return before.join(whole, "batch_id", "left_semi").select("batch_id", "files", "target")


def delete(spark: SparkSession, zone_root: str, keys: DataFrame) -> None:
    """Remove the objects named by ``keys.object_key`` and record them (see ``deleted``).

    Runs that hold such objects are replaced by new ones with their other objects, so files
    shared with objects that stay are no problem. One note switches all of them, after
    everything else is written: a deletion that stops half-way changes nothing. Replaced files
    are no longer read, and are left for the store's own clean-up.

    The zone's batches must be split into runs (see ``land``).
    """
    root = zone_root.rstrip("/")
    by = f"packed-{uuid.uuid4().hex}"
    gone = stored(read_runs(spark, root).join(keys, "object_key", "left_semi").select("object_key", "landed_at", "batch_id", "run"), "deleted-objects")
    if gone.isEmpty():
        return
    runs = stored(gone.select("batch_id", "run").distinct(), "runs-with-deleted-objects")
    others = read_runs(spark, root).join(runs, ["batch_id", "run"], "left_semi").join(gone, "object_key", "left_anti")
    land(others.withColumn("run", F.lit(f"{by}-0")), root, ["batch_id", "run"])
    record = gone.select("object_key", "landed_at", F.lit(by).alias("by"))
    record.write.mode("append").option("timestampFormat", _MICROS).json(f"{root}/{DELETED}")
    runs.withColumn("by", F.lit(by)).coalesce(1).write.mode("append").json(f"{root}/{REPLACED}")


def deleted(spark: SparkSession, zone_root: str) -> DataFrame:
    """``object_key, landed_at`` of every object that ``delete`` removed from the zone."""
    root = zone_root.rstrip("/")
    if not exists(spark, f"{root}/{REPLACED}") or not exists(spark, f"{root}/{DELETED}"):
        return spark.createDataFrame([], "object_key string, landed_at timestamp")
    notes = spark.read.schema(REPLACED_SCHEMA).json(f"{root}/{REPLACED}").select("by").distinct()
    return spark.read.schema(DELETED_SCHEMA).json(f"{root}/{DELETED}").join(notes, "by", "left_semi").drop("by")


def key_batch_id(object_key: Column) -> Column:
    """Batch date of an object key: digits after ``batch_id=``, else the date in the name."""
    newer = F.regexp_extract(object_key, r"batch_id=(\d{8})", 1)
    older = F.regexp_extract(object_key, r"(\d{4})-(\d{2})-(\d{2})", 0)
    return F.when(newer != "", newer).when(older != "", F.regexp_replace(older, "-", ""))


def scan_objects(spark: SparkSession, zone_root: str) -> DataFrame:
    """One row per stored file under ``zone_root``: ``object_key, batch_id, body``.

    Files are read whole, so line breaks are kept and zero-byte files give an empty body.
    """
    root = zone_root.rstrip("/")
    key = F.substring("path", len(root) + 2, 1 << 30)
    return read_files(list_files(spark, root)).select(key.alias("object_key"), key_batch_id(key).alias("batch_id"), F.col("text").alias("body"))
