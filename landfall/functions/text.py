"""Text and time expressions shared by the operators.

All are built-in Spark expressions except ``nfc``, which needs Unicode normalisation that
Spark SQL does not offer; it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# Leading or trailing white space, Unicode-aware (Java regex with UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(s: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def normalize_email(s: Column) -> Column:
    """Canonical e-mail: white space at the edges removed, then Unicode lower case."""
    return F.lower(strip_ws(s))


def email_domain(s: Column) -> Column:
    """Lower-cased, trimmed text after the last '@'; NULL when there is no '@'."""
    return F.when(
        F.instr(s, "@") > 0,
        F.lower(strip_ws(F.substring_index(s, "@", -1))),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def batch_id_of(ts: Column) -> Column:
    """Raw-zone batch id: the UTC date of a timestamp as yyyyMMdd."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def has_non_ascii(s: Column) -> Column:
    """True when a string holds any character above U+007F."""
    return F.coalesce(F.rlike(s, F.lit("[^\\x00-\\x7F]")), F.lit(False))


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form, so that composed and decomposed accents compare equal."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def parse_iso_utc(s: Column) -> Column:
    """Timestamp from ISO-8601 text: a date, with or without a time, fraction and offset.

    A missing time is midnight and a missing offset UTC; NULL when unparsable.
    """
    day, time = r"^\d{4}-\d{2}-\d{2}", r"[T ]\d{2}:\d{2}(:\d{2}([.]\d{1,9})?)?"
    full = (
        F.when(F.rlike(s, F.lit(f"{day}{time}(Z|[+-]\\d{{2}}:\\d{{2}})$")), s)
        .when(F.rlike(s, F.lit(f"{day}{time}$")), F.concat(s, F.lit("Z")))
        .when(F.rlike(s, F.lit(f"{day}$")), F.concat(s, F.lit("T00:00:00Z")))
    )
    # Spark wants seconds before an offset.
    return F.try_to_timestamp(F.regexp_replace(full, r"([T ]\d{2}:\d{2})(?=Z|[+-])", "$1:00"))
