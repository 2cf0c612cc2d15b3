"""Column expressions over JSON texts of any size, all JVM-side.

Bodies are read with ``from_json`` against a schema, so their size is not limited. Where the
kind of a value matters and not just its text, single records are held as VARIANT values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _path(path: str) -> str:
    """Dotted schema path to a variant JSON path; an empty path is the value itself."""
    return "$" if not path else "$." + path


#: Read JSON by its standard: no single quotes, no NaN, no limit on the length of a value.
STRICT = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    "maxStringLen": str(INT32_MAX), "maxNumLen": str(INT32_MAX), "columnNameOfCorruptRecord": "_corrupt",
}

# A private-use character around numbers that hold a fraction or an exponent.
_MARK = "\ue000"
_FRACTION = r"(?<![0-9.eE+-])-?(?:0|[1-9][0-9]*)(?:[.][0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)(?![0-9.eE+-])"


def seal(body: Column) -> Column:
    """A JSON object no body can hold itself: put after a body, it shows that the body ended."""
    return F.concat(F.lit('{"h":"'), F.xxhash64(body).cast("string"), F.lit('"}'))


def is_seal(value: Column, body: Column) -> Column:
    """Is a value read as ``struct<h: string>`` the seal of ``body``?"""
    return F.coalesce(value["h"] == F.xxhash64(body).cast("string"), F.lit(False))


def is_json(body: Column) -> Column:
    """True when a text is one valid JSON value, with nothing after it; NULL and blank are not."""
    sealed = F.concat(F.lit("["), body, F.lit(","), seal(body), F.lit("]"))
    # Objects are skipped over unread; other values need the general, slower reading.
    objects = F.from_json(sealed, "array<struct<h:string>>", STRICT)
    values = F.from_json(sealed, "array<string>", STRICT)
    quick = F.when(F.size(objects) == 2, is_seal(F.get(objects, 1), body))
    return F.coalesce(quick, (F.size(values) == 2) & (F.get(values, 1) == seal(body)), F.lit(False))


def mark_fractions(body: Column) -> Column:
    """Put numbers such as 1.50 or 1e400 in marked quotes, since reading rounds and shortens them."""
    parts = F.regexp_extract_all(body, F.lit(r'"(?:[^"\\]++|\\[\s\S])*+"|[^"]++|"'), F.lit(0))
    marked = F.transform(
        parts, lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, _FRACTION, f'"{_MARK}$0{_MARK}"'))
    )
    return F.when(F.rlike(body, F.lit(r"[:\[,]\s*-?[0-9]+[.eE]")), F.array_join(marked, "")).otherwise(body)


def has_marks(text: Column) -> Column:
    """Does a text hold numbers marked by ``mark_fractions``?"""
    return F.contains(text, F.lit(_MARK))


def unmark(text: Column) -> Column:
    """Give marked numbers back as they were written."""
    return F.regexp_replace(text, f'"?{_MARK}([0-9.eE+-]+){_MARK}"?', "$1")


def at(value: Column, path: str) -> Column:
    """Variant found at a dotted path; SQL NULL when the path does not exist."""
    return F.try_variant_get(value, _path(path), "variant")


def json_kind(value: Column) -> Column:
    """JSON kind of a variant: null, string, number, boolean, array or object.

    SQL NULL (a missing path) stays NULL so callers can tell 'absent' from JSON null.
    """
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def kind_at(value: Column, path: str) -> Column:
    """JSON kind at a dotted path (NULL when absent)."""
    return json_kind(at(value, path))


def is_object_at(value: Column, path: str) -> Column:
    """True when the value at a path is a JSON object (constant-time: a cast to an empty struct)."""
    return F.try_variant_get(value, _path(path), "struct<>").isNotNull()


def holds_value(value: Column, path: str) -> Column:
    """True when a path exists and holds something other than JSON null."""
    v = at(value, path)
    return v.isNotNull() & ~F.is_variant_null(v)


def is_int32(value: Column) -> Column:
    """True when a variant is a JSON integer literal that fits a signed 32-bit int.

    JSON integers parse to BIGINT variants; literals with a fraction or exponent parse to
    DECIMAL or DOUBLE and are refused even when integral (12.0 is not an integer field value).
    """
    as_long = F.try_variant_get(value, "$", "bigint")
    return (F.schema_of_variant(value) == "BIGINT") & as_long.between(INT32_MIN, INT32_MAX)


def results_texts(body: Column) -> Column:
    """JSON text of each element of the ``results`` array, strings unquoted; NULL without one."""
    return F.from_json(body, "struct<results:array<string>>", STRICT)["results"]


def results_objects(body: Column) -> Column:
    """For each element of the ``results`` array: is it a JSON object? NULL without an array."""
    # A single reading tells unless some element is neither an object nor null.
    objects = F.from_json(body, "struct<results:array<struct<>>>", STRICT)["results"]
    mixed = F.try_variant_get(F.try_parse_json(body), "$.results", "array<variant>")
    return F.coalesce(
        F.transform(objects, lambda e: e.isNotNull()),
        F.transform(mixed, lambda e: F.coalesce(is_object_at(e, ""), F.lit(False))),
        F.transform(results_texts(body), lambda t: F.coalesce(t.startswith("{"), F.lit(False))),
    )
