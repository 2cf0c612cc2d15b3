"""Cut account secrets or whole persons out of raw responses and leave every other character as it is.

Rewriting parsed JSON could change digits, escapes or repeated members. Instead the text's own
spans are kept: only ``login`` objects that hold a secret are put together anew, from the text
of their other members, and records of erased persons become ``{}``. Spark has no function that tells where a value stands in a text, so this
runs as an Arrow-batched function that leaves the reading to Python's C scanner.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from json.decoder import JSONDecoder, scanstring

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of ``login`` that no published table uses.
SECRETS = frozenset({"password", "salt", "md5", "sha1", "sha256"})

_blank = re.compile(r"[ \t\n\r]*").match


def _refuse(name: str):
    raise ValueError("not a JSON number")


_scan = JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse).scan_once


def _after(text: str, at: int) -> int:
    return _blank(text, at).end()


def _members(text: str, at: int) -> Iterator[tuple[str, int, int, int]]:
    """(name, start, start of the value, end) of each member of the object that begins at ``at``."""
    at = _after(text, at + 1)
    while text[at] != "}":
        start = at = _after(text, at + 1) if text[at] == "," else at
        name, at = scanstring(text, at + 1)
        value = _after(text, _after(text, at) + 1)
        at = _scan(text, value)[1]
        yield name, start, value, at
        at = _after(text, at)


def _elements(text: str, at: int) -> Iterator[int]:
    """Start of each element of the array that begins at ``at``."""
    at = _after(text, at + 1)
    while text[at] != "]":
        at = _after(text, at + 1) if text[at] == "," else at
        yield at
        at = _after(text, _scan(text, at)[1])


def _records(text: str | None) -> list[tuple[int, int]] | None:
    """(position among the results, start) of each record of a body; None for a text that is not JSON."""
    try:
        root = _after(text, 0)
        if _after(text, _scan(text, root)[1]) != len(text):
            return None
    except (TypeError, ValueError, StopIteration, RecursionError):
        return None
    arrays = [v for name, _, v, _ in _members(text, root) if name == "results" and text[v] == "["] if text[root] == "{" else []
    return [(pos, at) for array in arrays for pos, at in enumerate(_elements(text, array)) if text[at] == "{"]


def redacted(body: str | None, secrets: frozenset[str] = SECRETS) -> tuple[str | None, int | None]:
    """The body without the secrets of its records, and how many records lost any.

    (None, None) for a text that is not JSON: it may hide secrets anywhere.
    """
    records = _records(body)
    if records is None:
        return None, None
    parts, done, count = [], 0, 0
    for _, record in records:
        lost = False
        for name, _, login, end in _members(body, record):
            if name == "login" and body[login] == "{":
                members = [(n, body[s:e]) for n, s, _, e in _members(body, login)]
                kept = [text for n, text in members if n not in secrets]
                if len(kept) < len(members):
                    parts += [body[done:login], "{", ",".join(kept), "}"]
                    done, lost = end, True
        count += lost
    return "".join([*parts, body[done:]]), count


def redact(envelopes: DataFrame) -> DataFrame:
    """``envelopes`` with ``body`` redacted and ``redacted``, the number of records that lost secrets."""

    @F.pandas_udf("body string, redacted long")
    def clean(bodies: pd.Series) -> pd.DataFrame:
        done = [redacted(b) for b in bodies]
        return pd.DataFrame({"body": pd.Series([b for b, _ in done], dtype=object), "redacted": pd.array([n for _, n in done], dtype="Int64")})

    others = [c for c in envelopes.columns if c != "body"]
    return envelopes.select(*others, clean("body").alias("_clean")).select(*others, "_clean.*")


def account_uuids(body: str | None) -> list[tuple[int, int, int, str]] | None:
    """(pos, start, end, uuid) of each account id in the records of a body; None if it is not JSON.

    ``start`` and ``end`` are the record's own. Repeated members give several rows; values that
    are no strings count by their text, as in the typed table.
    """
    records = _records(body)
    if records is None:
        return None
    found = []
    for pos, start in records:
        logins = [v for name, _, v, _ in _members(body, start) if name == "login" and body[v] == "{"]
        ids = [(v, end) for login in logins for name, _, v, end in _members(body, login) if name == "uuid"]
        texts = [scanstring(body, v + 1)[0] if body[v] == '"' else body[v:end] for v, end in ids if body[v:end] != "null"]
        if texts:
            end = _scan(body, start)[1]
            # Half of an escaped pair is no text that Spark could hold.
            found += [(pos, start, end, t.encode(errors="replace").decode()) for t in texts]
    return found


def find_accounts(envelopes: DataFrame) -> DataFrame:
    """``object_key`` and ``accounts``, an array of (pos, start, end, uuid); NULL for bodies that are not JSON."""

    @F.pandas_udf("array<struct<pos: int, start: int, end: int, uuid: string>>")
    def find(bodies: pd.Series) -> pd.Series:
        names = ("pos", "start", "end", "uuid")
        found = [account_uuids(b) for b in bodies]
        return pd.Series([None if f is None else [dict(zip(names, a)) for a in f] for f in found], dtype=object)

    return envelopes.select("object_key", find("body").alias("accounts"))


def emptied(body: str, spans: list[tuple[int, int]]) -> str:
    """The body with ``{}`` in place of each span."""
    parts, done = [], 0
    for start, end in sorted(spans):
        parts += [body[done:start], "{}"]
        done = end
    return "".join([*parts, body[done:]])


def without_records(envelopes: DataFrame, spans: DataFrame) -> DataFrame:
    """``envelopes`` with the records at ``spans`` (``object_key, spans``: array of (start, end)) emptied.

    ``erased`` counts them. Where ``spans`` is NULL so are ``body`` and ``erased``.
    """

    @F.pandas_udf("string")
    def cut(bodies: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else emptied(b, [(p["start"], p["end"]) for p in s]) for b, s in zip(bodies, places)], dtype=object)

    others = [c for c in envelopes.columns if c != "body"]
    erased = F.when(F.col("spans").isNotNull(), F.size("spans")).cast("long").alias("erased")
    return envelopes.join(spans, "object_key", "left").select(*others, cut("body", "spans").alias("body"), erased)
