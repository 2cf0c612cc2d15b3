"""Projections of typed person records: the flat record and the four published tables.

Each is a single narrow ``select`` (one output row per input row, duplicates and all-NULL
rows kept), so Catalyst collapses them into the scan and prunes every nested field that
is not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import contract


def flat_columns(mapping: list[tuple[str, str]] = contract.FLAT_COLUMNS) -> list[Column]:
    """``col(path).alias(name)`` for every leaf; a NULL parent struct gives a NULL leaf."""
    return [F.col(path).alias(name) for path, name in mapping]


def flatten_people(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 34 flat person columns in contract order, after any ``keep`` columns."""
    return records.select(*(keep or []), *flat_columns())


def stringify(c: Column) -> Column:
    """Text of a value for a text-only target: integers as decimal digits, NULL kept."""
    return c.cast("string")


def _table(flat: DataFrame, columns: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    out = []
    for name, source in columns:
        c = F.col(source)
        if source == "street_number":
            c = stringify(c)
        out.append(c.alias(name))
    return flat.select(*keep, *out)


def _flat(records: DataFrame, keep: list[str]) -> DataFrame:
    return records.select(*keep, *flat_columns())


def project_users(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """users: gender, first_name, last_name, title, email, username."""
    keep = keep or []
    return _table(_flat(records, keep), contract.USERS_COLUMNS, keep)


def project_addresses(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """addresses: street_name, street_number (as text), city, state, country, postcode."""
    keep = keep or []
    return _table(_flat(records, keep), contract.ADDRESSES_COLUMNS, keep)


def project_logins(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """logins: username only; passwords, salts and hashes never leave the flat record."""
    keep = keep or []
    return _table(_flat(records, keep), contract.LOGINS_COLUMNS, keep)


def project_contacts(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """contacts: phone, cell."""
    keep = keep or []
    return _table(_flat(records, keep), contract.CONTACTS_COLUMNS, keep)


def stringify_fields(records: DataFrame) -> DataFrame:
    """``object_key, pos, street_number, postcode`` as text for the addresses table."""
    return records.select(
        "object_key",
        "pos",
        stringify(F.col("location.street.number")).alias("street_number"),
        F.col("location.postcode").alias("postcode"),
    )


def loaded_row(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All 14 loaded values once, after ``keep`` (lineage) columns, in published order."""
    keep = keep or []
    flat = _flat(records, keep)
    cols: list[Column] = []
    seen: set[str] = set()
    for table in contract.PUBLISHED_TABLES.values():
        for name, source in table:
            if name in seen:
                continue
            seen.add(name)
            c = F.col(source)
            if source == "street_number":
                c = stringify(c)
            cols.append(c.alias(name))
    return flat.select(*keep, *cols)
