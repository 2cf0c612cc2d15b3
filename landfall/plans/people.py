"""Person-level jobs: latest state per uuid, address history and identity clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall import contract
from landfall.operators import identity, persons
from landfall.session import work_dir
from landfall.sources import versions
from landfall.sources.tables import PERSON_RECORDS, read_table


def person_latest_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every typed record into a person table keyed by uuid, latest fetch winning.

    The records are merged twice into a fresh table; the second merge must change nothing.
    """
    table = f"{work_dir(spark, 'persons')}/person_latest"
    records = read_table(spark, tables_dir, PERSON_RECORDS)
    identity.merge_latest(spark, records, table)
    identity.merge_latest(spark, records, table)
    return identity.read_latest(spark, table)


def person_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and phone history of every person as validity intervals."""
    return identity.address_history(read_table(spark, tables_dir, PERSON_RECORDS))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records grouped into persons by chaining shared uuids or normalised e-mails."""
    return identity.identity_clusters(spark, read_table(spark, tables_dir, PERSON_RECORDS))


def person_merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose latest rows tie on fetch, ingestion, object and position but differ in any field."""
    return identity.merge_conflicts(read_table(spark, tables_dir, PERSON_RECORDS))


PERSON_KEYS = "person_keys"


def publish_persons(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Publish the four tables with one row per person each, tied by ``person_id``.

    They replace their earlier version together. Beside them stands ``person_keys`` with the
    ``person_id`` of everybody ever published, so that persons keep theirs, also after an absence.
    Returns the tables joined.
    """
    known = versions.read(spark, root, PERSON_KEYS) if versions.exists(spark, root) else None
    rows = persons.joinable_rows(records, known)
    keys = rows.select("uuid", "person_id", "source_username")
    if known is not None:
        keys = keys.unionByName(known.join(keys, "uuid", "left_anti"))
    tables = {name: rows.select("person_id", *[c for c, _ in columns]) for name, columns in contract.PUBLISHED_TABLES.items()}
    versions.replace_together({**tables, PERSON_KEYS: keys}, root)
    # Users and logins both hold the username.
    published = [versions.read(spark, root, PERSON_KEYS), versions.read(spark, root, "users").drop("username")]
    published += [versions.read(spark, root, name) for name in tables if name != "users"]
    return reduce(lambda a, b: a.join(b, "person_id"), published).select("uuid", "person_id", "source_username", *contract.LOADED_COLUMNS)


def joinable_person_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, addresses, logins and contacts with one row per person each, joined by their key."""
    return publish_persons(spark, read_table(spark, tables_dir, PERSON_RECORDS), work_dir(spark, "person-tables"))


# Reference results in DuckDB SQL over the tables registered as views by name.
def _greatest_first(schema: T.StructType, prefix: str = "") -> list[str]:
    """Sort keys for all fields in order, NULL last and a NULL struct after a struct of NULLs."""
    keys = []
    for f in schema.fields:
        name = f'{prefix}"{f.name}"'
        nested = _greatest_first(f.dataType, f"{name}.") if isinstance(f.dataType, T.StructType) else []
        keys += [f"({name} IS NOT NULL) DESC", *nested] if nested else [f"{name} DESC NULLS LAST"]
    return keys


LATEST_PERSON_SQL = f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY login.uuid
      ORDER BY fetched_at DESC, ingested_at DESC, object_key DESC, pos DESC, {", ".join(_greatest_first(contract.PERSON_SCHEMA))}) AS rn
    FROM person_records WHERE login.uuid IS NOT NULL) WHERE rn = 1
"""

MERGE_CONFLICTS_SQL = """
WITH o AS (
  SELECT login.uuid AS uuid, fetched_at, ingested_at, object_key, pos,
         count(DISTINCT (gender, name, location, email, login, dob, registered, phone, cell, id,
                         picture, nat)) AS variants, count(*) AS rows
  FROM person_records WHERE login.uuid IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5),
l AS (
  SELECT *, row_number() OVER (PARTITION BY uuid
    ORDER BY fetched_at DESC, ingested_at DESC, object_key DESC, pos DESC) AS rn FROM o)
SELECT uuid, fetched_at, ingested_at, object_key, pos, variants, rows FROM l
WHERE rn = 1 AND variants >= 2
"""

PERSON_LATEST_SQL = f"""
SELECT login.uuid AS uuid, object_key, fetched_at, email, login.username AS username, phone, location.city AS city, nat
FROM ({LATEST_PERSON_SQL})
"""

ADDRESS_HISTORY_SQL = """
WITH r AS (
  SELECT login.uuid AS uuid, fetched_at, ingested_at, object_key, pos,
         location.street.name AS street_name, location.street.number AS street_number,
         location.city AS city, location.postcode AS postcode, phone
  FROM person_records WHERE login.uuid IS NOT NULL),
s AS (
  SELECT *, lag((street_name, street_number, city, postcode, phone)) OVER w AS prev,
         row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY uuid ORDER BY fetched_at, ingested_at, object_key, pos)),
v AS (
  SELECT * FROM s
  WHERE rn = 1 OR prev IS DISTINCT FROM (street_name, street_number, city, postcode, phone))
SELECT uuid, street_name, street_number, city, postcode, phone, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY uuid ORDER BY fetched_at, ingested_at, object_key, pos) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY uuid ORDER BY fetched_at, ingested_at, object_key, pos) IS NULL AS is_current
FROM v
"""
