"""Record-level jobs: decode raw envelopes and project typed person records.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. None of them
shuffles: decoding and validation are per envelope, projections are per record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.operators import decode, project
from landfall.sources.tables import PERSON_RECORDS, RAW_ENVELOPES, read_table


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.spread(read_table(spark, tables_dir, RAW_ENVELOPES))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PERSON_RECORDS)


def first_loadable_object(envelopes: DataFrame) -> DataFrame:
    """One-row frame with the default object of ``batch_users``.

    The valid object holding at least one record with the earliest ``landed_at``, ties
    going to the smaller ``object_key``. A single min-aggregate, combined map-side.
    """
    # Not a filter: Spark would move it down to the scan and read the JSON of every body many times over.
    key = F.when(F.size("_records") > 0, F.struct("landed_at", "object_key"))
    return decode.with_records(envelopes).agg(F.min(key).alias("k")).select(
        F.col("k.object_key").alias("object_key")
    ).where(F.col("object_key").isNotNull())


def users_of_object(envelopes: DataFrame, object_key: str | None = None) -> DataFrame:
    """Users held by one raw object, one row per results element in order."""
    if object_key is None:
        chosen = envelopes.join(F.broadcast(first_loadable_object(envelopes)), "object_key")
    else:
        chosen = envelopes.where(F.col("object_key") == object_key)
    typed = decode.valid_records(chosen)
    return project.project_users(typed, keep=["pos"]).orderBy("pos")


def batch_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which users does one raw object contain? Default object: the first loadable one."""
    return users_of_object(_envelopes(spark, tables_dir))


def explode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per results element of every parsable envelope, with its e-mail text."""
    return decode.explode_results(_envelopes(spark, tables_dir), Observation(f"rejected_bodies_{uuid.uuid4().hex}"))


def apply_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed integer leaves, postcode and e-mail of every raw record, with a corrupt flag."""
    return decode.apply_schema(_envelopes(spark, tables_dir))


def validate_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """May each raw object be loaded, and if not, why not."""
    return decode.validate_envelopes(_envelopes(spark, tables_dir))


def field_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema violations in raw records by field path and JSON kind found."""
    return decode.field_type_violations(_envelopes(spark, tables_dir))


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in raw records that the person schema does not declare (typing drops them)."""
    return decode.schema_drift_keys(_envelopes(spark, tables_dir))


def records_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records held versus records declared in each object's info block."""
    return decode.results_lengths(_envelopes(spark, tables_dir))


def stringify_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street number and postcode rendered as text, NULLs kept."""
    return project.stringify_fields(_records(spark, tables_dir))


def flatten_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 34 flat person columns of every typed record."""
    return project.flatten_people(_records(spark, tables_dir))


def project_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """users table rows of every typed record."""
    return project.project_users(_records(spark, tables_dir))


def project_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """addresses table rows of every typed record."""
    return project.project_addresses(_records(spark, tables_dir))


def project_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """logins table rows of every typed record."""
    return project.project_logins(_records(spark, tables_dir))


def project_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """contacts table rows of every typed record."""
    return project.project_contacts(_records(spark, tables_dir))


# Reference results in DuckDB SQL over the tables registered as views by name.
FLAT_PEOPLE_SQL = """
SELECT gender, name.title AS name_title, name.first AS name_first, name.last AS name_last,
       location.street.number AS street_number, location.street.name AS street_name,
       location.city AS city, location.state AS state, location.country AS country,
       location.postcode AS postcode, location.coordinates.latitude AS latitude,
       location.coordinates.longitude AS longitude, location.timezone."offset" AS timezone_offset,
       location.timezone.description AS timezone_timezone_description, email,
       login.uuid AS login_uuid, login.username AS login_username, login."password" AS login_password,
       login.salt AS login_salt, login.md5 AS login_md5, login.sha1 AS login_sha1,
       login.sha256 AS login_sha256, dob.date AS dob_date, dob.age AS dob_age,
       registered.date AS registered_date, registered.age AS registered_age, phone, cell,
       id.name AS id_name, id.value AS id_value, picture.large AS picture_large,
       picture.medium AS picture_medium, picture.thumbnail AS picture_thumbnail, nat
FROM person_records
"""

USERS_ROWS_SQL = """
SELECT gender, name.first AS first_name, name.last AS last_name, name.title AS title,
       email, login.username AS username
FROM person_records
"""

ADDRESSES_ROWS_SQL = """
SELECT location.street.name AS street_name, CAST(location.street.number AS VARCHAR) AS street_number,
       location.city AS city, location.state AS state, location.country AS country,
       location.postcode AS postcode
FROM person_records
"""

LOGINS_ROWS_SQL = "SELECT login.username AS username FROM person_records"

CONTACTS_ROWS_SQL = "SELECT phone, cell FROM person_records"

STRINGIFIED_FIELDS_SQL = """
SELECT object_key, pos, CAST(location.street.number AS VARCHAR) AS street_number,
       location.postcode AS postcode
FROM person_records
"""
