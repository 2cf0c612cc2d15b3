"""Clean the typed record table and compare it with the raw zone, record by record.

A record is known by its source: the object and the position within its results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.decode import valid_records
from landfall.operators.project import flat_columns
from landfall.session import stored

SOURCE = ["object_key", "pos"]


def without_replays(records: DataFrame) -> DataFrame:
    """Typed records without rows that repeat their source record.

    Of the rows of one source only those ingested last stay, and of complete copies among
    them one. Rows that still differ all stay. Rows without an object or position are taken as
    one source. Only sources with several rows are compared; all others pass as they are.
    """
    counted = records.groupBy(*SOURCE).agg(F.count(F.lit(1)).alias("_rows"), F.max("ingested_at").alias("_last"))
    # Stored, so that Spark sees when the few repeated sources can be broadcast.
    again = stored(counted.where("_rows > 1").drop("_rows"), "repeated-sources")
    again = again.select(F.struct(*SOURCE).alias("_source"), "_last")
    keyed = records.withColumn("_source", F.struct(*SOURCE))
    last = keyed.join(again, "_source").where(F.col("ingested_at").eqNullSafe(F.col("_last"))).select(*records.columns)
    return keyed.join(again, "_source", "left_anti").select(*records.columns).unionByName(last.distinct())


def _digest() -> Column:
    """128 bits that tell flat records apart. Hashes skip NULLs, so each column tells if it is one."""
    values = [v for c in flat_columns() for v in (c, c.isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def compare_typed(envelopes: DataFrame, records: DataFrame) -> DataFrame:
    """Per raw object: ``raw_records, typed_records, missing, extra, changed``.

    Records of valid objects are expected in the typed table at their position, with the same
    34 flat columns in every row there. Invalid objects have none. Typed records of objects
    outside ``envelopes`` are left out.
    """
    keys = envelopes.select("object_key")
    want = valid_records(envelopes).select(*SOURCE, _digest().alias("want"), F.lit(None).alias("have"))
    have = records.join(keys, "object_key", "left_semi").select(*SOURCE, F.lit(None).alias("want"), _digest().alias("have"))
    # Smallest and largest digest tell whether all rows agree, so repeated rows need no pairing.
    both = want.unionByName(have).groupBy(*SOURCE).agg(F.max("want").alias("want"), F.min("have").alias("least"), F.max("have").alias("most"))
    expected, found = F.col("want").isNotNull(), F.col("most").isNotNull()
    counts = both.groupBy("object_key").agg(
        F.count_if(expected).alias("raw_records"),
        F.count_if(found).alias("typed_records"),
        F.count_if(expected & ~found).alias("missing"),
        F.count_if(found & ~expected).alias("extra"),
        F.count_if(expected & found & ((F.col("least") != F.col("want")) | (F.col("most") != F.col("want")))).alias("changed"),
    )
    return keys.join(counts, "object_key", "left").fillna(0)
