"""One row per person for the published tables: a lasting key and a username of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.profile import latest_rows
from landfall.operators.project import loaded_row
from landfall.session import stored

#: Digits of the largest key.
_KEY_DIGITS = 19


def with_person_ids(persons: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``persons`` (``uuid``, ...) with ``person_id``: the one in ``known``, else a new, greater one.

    The result is stored, since new numbers depend on how Spark splits the rows.
    """
    if known is None:
        return stored(persons.withColumn("person_id", F.monotonically_increasing_id() + 1), "person-ids")
    last = known.agg(F.max("person_id")).first()[0] or 0
    joined = persons.join(known.select("uuid", "person_id"), "uuid", "left")
    return stored(joined.withColumn("person_id", F.coalesce("person_id", F.monotonically_increasing_id() + F.lit(last + 1))), "person-ids")


def with_unique_usernames(persons: DataFrame) -> DataFrame:
    """Rename ``username`` to ``source_username`` and add a ``username`` that no other person has.

    Of persons who share a username the one with the smallest ``person_id`` keeps it, so it stays
    with the same person when more arrive. The others get their ``person_id`` appended, filled up
    with zeros to one length for all: two such names are equal only if both parts are. That length
    exceeds every run of digits at the end of a given username, so none of those is met either.
    """
    source = F.col("source_username")
    persons = persons.withColumnRenamed("username", "source_username")
    digits = persons.agg(F.max(F.length(source) - F.length(F.rtrim(source, F.lit("0123456789"))))).first()[0] or 0
    # Stored, so that Spark sees when the few shared names can be broadcast.
    sharing = persons.where(source.isNotNull()).groupBy(source).agg(F.min("person_id").alias("_keeper"), F.count(F.lit(1)).alias("_n"))
    shared = stored(sharing.where("_n > 1").drop("_n"), "shared-usernames")
    own = F.concat(source, F.lpad(F.col("person_id").cast("string"), max(_KEY_DIGITS, digits + 1), "0"))
    username = F.when(F.col("_keeper") != F.col("person_id"), own).otherwise(source)
    return persons.join(shared, "source_username", "left").withColumn("username", username).drop("_keeper")


def joinable_rows(records: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per person: ``uuid, person_id, source_username`` and the 14 published values.

    The values are those of the person's latest record. ``known`` holds the ``uuid, person_id``
    given out earlier. Records without a uuid belong to no person and are left out.
    """
    return with_unique_usernames(with_person_ids(loaded_row(latest_rows(records), keep=["uuid"]), known))
