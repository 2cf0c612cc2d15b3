"""Person identity: the latest state per uuid, address/phone history, and record clusters.

* ``merge_latest`` keeps a person table keyed by uuid, split into hash buckets. A merge
  reads only the buckets its updates touch, resolves each changed uuid with one
  max-aggregate and rewrites just those buckets; merging the same rows again, or in another order,
  leaves the table unchanged.
* ``address_history`` turns each person's rows into validity intervals (SCD type 2).
* ``identity_clusters`` links records sharing a uuid or a normalised e-mail and labels
  the connected components (see ``components``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import contract
from landfall.functions.text import normalize_email
from landfall.operators import ordered
from landfall.operators.components import connected_components
from landfall.operators.profile import LATEST_ORDER, PERSON_FIELDS, latest_rows
from landfall.session import stored

PERSON_BUCKETS = 64

PERSON_COLUMNS = {
    "uuid": "uuid", "object_key": "object_key", "fetched_at": "fetched_at", "email": "email",
    "username": "login.username", "phone": "phone", "city": "location.city", "nat": "nat",
}
_STORED = ["uuid", *LATEST_ORDER, *PERSON_FIELDS, "bucket"]


def _bucket(uuid: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(uuid), F.lit(buckets)).cast("int")


def latest_candidates(records: DataFrame, buckets: int = PERSON_BUCKETS) -> DataFrame:
    """One candidate row per uuid from a batch of typed records, in stored layout."""
    return latest_rows(records).withColumn("bucket", _bucket(F.col("uuid"), buckets))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _versions(rows: DataFrame, prefix: str = "") -> DataFrame:
    """``uuid``, ``<prefix>at`` and ``<prefix>content``: the order and a digest of each row's fields."""
    content = F.unhex(F.sha2(F.to_json(F.struct(*PERSON_FIELDS)), 256))
    return rows.select(F.col("login.uuid").alias("uuid"), F.struct(*LATEST_ORDER).alias(f"{prefix}at"), content.alias(f"{prefix}content"))


def changed_persons(records: DataFrame, current: DataFrame) -> DataFrame:
    """``uuid`` of persons who are new, or have a record that may replace the one in ``current``.

    Only keys and digests are shuffled. Records that are stored already, or older, change nobody.
    """
    both = _versions(records).where("uuid IS NOT NULL").join(_versions(current, "held_"), "uuid", "left")
    return both.where("held_at IS NULL OR at > held_at OR (at = held_at AND content != held_content)").select("uuid").distinct()


def merge_latest(spark: SparkSession, records: DataFrame, table_root: str, buckets: int = PERSON_BUCKETS) -> None:
    """Upsert typed records into the person table: update matched uuids, insert new ones.

    Only buckets holding an updated uuid are read and rewritten, and only persons who may change
    are compared in full. The merged rows are stored before the rewrite, so the overwrite never
    reads what it replaces.
    """
    if _exists(spark, table_root):
        uuid = F.col("login.uuid")
        touched = records.where(uuid.isNotNull()).select(_bucket(uuid, buckets).alias("bucket")).distinct()
        # At most ``buckets`` numbers; as literals they keep the other partitions from being read.
        current = spark.read.parquet(table_root).where(F.col("bucket").isin([r["bucket"] for r in touched.collect()])).select(*_STORED)
        # Stored, so that Spark sees when they are few enough to broadcast and full rows stay put.
        changed = stored(changed_persons(records, current), "changed-persons")
        columns = ["uuid", *LATEST_ORDER, *PERSON_FIELDS]
        rivals = current.select(*columns).unionByName(records.withColumn("uuid", uuid).select(*columns))
        merged = latest_candidates(rivals.join(changed, "uuid", "left_semi"), buckets).select(*_STORED)
        merged = stored(current.join(changed, "uuid", "left_anti").unionByName(merged), "merged-persons")
    else:
        merged = latest_candidates(records, buckets)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_root)
    )


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    """The person table in its published columns."""
    return spark.read.parquet(table_root).select(*[F.col(path).alias(name) for name, path in PERSON_COLUMNS.items()])


def merge_conflicts(records: DataFrame) -> DataFrame:
    """Persons whose latest rows tie on every ordering key but differ in any person field.

    For such a uuid the person table keeps the greatest values, a deterministic but
    arbitrary choice worth reviewing. Rows per (uuid, order) are reduced to distinct
    payload texts first, then the latest order per uuid is kept: two aggregations, both
    combined map-side, so a person with many rows never lands whole in one task.
    """
    payload = F.to_json(F.struct(*[F.col(f.name) for f in contract.PERSON_SCHEMA.fields]))
    per_order = (
        records.where(F.col("login.uuid").isNotNull())
        .groupBy(F.col("login.uuid").alias("uuid"), *LATEST_ORDER)
        .agg(F.count_distinct(payload).alias("variants"), F.count(F.lit(1)).alias("rows"))
    )
    latest = per_order.groupBy("uuid").agg(
        F.max(F.struct(*LATEST_ORDER, "variants", "rows")).alias("w")
    )
    return latest.select(
        "uuid", *[F.col(f"w.{c}").alias(c) for c in LATEST_ORDER], "w.variants", "w.rows"
    ).where(F.col("variants") >= 2)


TRACKED = ["street_name", "street_number", "city", "postcode", "phone"]


def address_history(records: DataFrame) -> DataFrame:
    """Validity intervals of each person's (street, number, city, postcode, phone).

    A version starts at a person's first row and wherever the tracked value differs from
    the previous row's (NULL equal to NULL); it lasts until the next version starts.
    Neighbouring rows are found by range partitioning (see ``ordered``), so a person with
    a very large share of all rows is still split over many tasks.
    """
    rows = records.where(F.col("login.uuid").isNotNull()).select(
        F.col("login.uuid").alias("uuid"),
        *[F.col(c) for c in LATEST_ORDER],
        F.col("location.street.name").alias("street_name"),
        F.col("location.street.number").alias("street_number"),
        F.col("location.city").alias("city"),
        F.col("location.postcode").alias("postcode"),
        F.col("phone"),
    )
    # One text per tracked tuple: equal texts exactly when all five values are equal.
    rows = rows.withColumn("_t", F.to_json(F.struct(*TRACKED)))
    with_prev = ordered.neighbour_in_order(rows, "uuid", LATEST_ORDER, ["_t"], "previous")
    starts = with_prev.where(~F.col("has_previous") | (F.col("previous__t") != F.col("_t")))
    versions = starts.select("uuid", *TRACKED, F.col("fetched_at").alias("valid_from"), *LATEST_ORDER)
    with_next = ordered.neighbour_in_order(versions, "uuid", LATEST_ORDER, ["valid_from"], "next")
    return with_next.select(
        "uuid",
        *TRACKED,
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
    )


def record_links(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the record graph: nodes are distinct (object_key, pos); each edge
    ties a node to a key it carries, a uuid or a normalised e-mail."""
    base = records.select(
        "object_key", "pos", F.col("login.uuid").alias("uuid"), normalize_email(F.col("email")).alias("em")
    )
    nodes = base.select("object_key", "pos").distinct()
    by_uuid = base.where(F.col("uuid").isNotNull()).select(
        "object_key", "pos", F.concat(F.lit("u:"), F.col("uuid")).alias("hub")
    )
    by_email = base.where(F.col("em").isNotNull()).select(
        "object_key", "pos", F.concat(F.lit("e:"), F.col("em")).alias("hub")
    )
    edges = by_uuid.unionByName(by_email).distinct()
    return nodes, edges


def record_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(object_key, pos, label): the smallest record reachable from every node over shared keys.

    Each key ties its nodes to the smallest of them, so a key shared by n records costs n
    links. Chains of any length end after a number of rounds that follows their logarithm.
    """
    node = F.struct("object_key", "pos")
    edges = stored(edges.select("hub", node.alias("node")), "record-links")
    first = stored(edges.groupBy("hub").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "record-hubs")
    joined = connected_components(edges.join(first, "hub").select("node", "first"), "node", "first")
    labels = nodes.select(node.alias("node")).join(joined, "node", "left")
    return labels.select("node.*", F.coalesce("component", "node").alias("label"))


def identity_clusters(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Cluster id (smallest member as ``object_key#pos``) and size for every record node."""
    labels = stored(record_clusters(*record_links(records)), "record-labels")
    # Both sides are plain scans, so adaptive execution can split a cluster of any size.
    sizes = stored(labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")), "cluster-sizes")
    return labels.join(sizes, "label").select(
        "object_key",
        "pos",
        F.concat(F.col("label.object_key"), F.lit("#"), F.col("label.pos").cast("string")).alias("cluster_id"),
        "cluster_size",
    )
