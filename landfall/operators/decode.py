"""Decode raw API envelopes: validate, explode and type person records.

An envelope is one stored API response (``object_key``, ``body``). One reading of its body
against the person schema yields all typed records and shows whether every value fits, so a
valid object needs no second look, no shuffle and no limit on its size. Only objects that don't
fit are taken apart record by record to find out why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import contract
from landfall.functions import json as J

# Reason codes of validate_envelopes, in order of precedence.
REASONS = ["empty_body", "broken_json", "no_results", "null_record", "type_mismatch"]

_VIOLATION = "struct<path: string, found_kind: string>"


def _plain(record: Column, schema: T.StructType) -> Column:
    """A typed record with the numbers in its text fields as they were written."""
    fields = []
    for f in schema.fields:
        value = record[f.name]
        if isinstance(f.dataType, T.StructType):
            value = F.when(value.isNotNull(), _plain(value, f.dataType))
        elif isinstance(f.dataType, T.StringType):
            value = J.unmark(value)
        fields.append(value.alias(f.name))
    return F.struct(*fields)


def _plain_records(records: Column, text: Column, schema: T.StructType) -> Column:
    return F.when(J.has_marks(text), F.transform(records, lambda r: F.when(r.isNotNull(), _plain(r, schema)))).otherwise(records)


def with_records(envelopes: DataFrame, body_col: str = "body", schema: T.StructType = contract.PERSON_SCHEMA) -> DataFrame:
    """Add ``_records``, the typed records of a valid envelope; NULL when it is not valid.

    Missing keys and JSON null give NULL. String fields take numbers, booleans, objects and
    arrays as their JSON text. Keys are case-sensitive; of repeated ones the last counts.
    """
    item = T.StructType([T.StructField("h", T.StringType()), T.StructField("results", T.ArrayType(schema))])
    whole = T.StructType([T.StructField("v", T.ArrayType(item)), T.StructField("_corrupt", T.StringType())])
    text = F.col("_text")
    around = F.concat(F.lit('{"v":['), J.seal(text), F.lit(","), text, F.lit(","), J.seal(text), F.lit("]}"))
    v = F.col("_read.v")
    records = F.get(v, 1)["results"]
    fits = (
        F.col("_read._corrupt").isNull() & (F.size(v) == 3)
        & J.is_seal(F.get(v, 0), text) & J.is_seal(F.get(v, 2), text) & F.forall(records, lambda r: r.isNotNull())
    )
    read = envelopes.withColumn("_text", J.mark_fractions(F.col(body_col)))
    read = read.withColumn("_read", F.from_json(around, whole, J.STRICT))
    return read.withColumn("_records", F.when(fits, _plain_records(records, text, schema))).drop("_text", "_read")


def record_is_bad(e: Column, schema: T.StructType = contract.PERSON_SCHEMA) -> Column:
    """True when one results element breaks the schema (see ``record_violations``).

    Built to short-circuit on good records: each struct path costs one cast to an empty
    struct, each integer path one type test, and nothing is rendered.
    """
    bad = F.lit(False)
    for path in contract.object_paths(schema):
        bad = bad | (~J.is_object_at(e, path) & J.holds_value(e, path))
    for path in contract.integer_paths(schema):
        v = J.at(e, path)
        bad = bad | (v.isNotNull() & ~F.is_variant_null(v) & ~F.coalesce(J.is_int32(v), F.lit(False)))
    return bad


def record_violations(
    e: Column, schema: T.StructType = contract.PERSON_SCHEMA
) -> Column:
    """Schema violations of one results element, as array<struct<path, found_kind>>.

    Integer fields must hold a JSON integer within 32 bits; struct fields must hold an
    object. JSON null and absent keys are fine, scalars in string fields are fine, and a
    child is only inspected when its parent is an object (absent otherwise). Good records
    take the cheap ``record_is_bad`` path and yield an empty array.
    """
    checks = []
    for path in contract.integer_paths(schema):
        v = J.at(e, path)
        kind = J.json_kind(v)
        checks.append(
            F.when(
                v.isNotNull() & (kind != "null") & ~F.coalesce(J.is_int32(v), F.lit(False)),
                F.struct(F.lit(path).alias("path"), kind.alias("found_kind")),
            )
        )
    for path in contract.object_paths(schema):
        kind = J.kind_at(e, path)
        checks.append(
            F.when(
                kind.isNotNull() & ~kind.isin("null", "object"),
                F.struct(F.lit(path).alias("path"), kind.alias("found_kind")),
            )
        )
    empty = F.array().cast(f"array<{_VIOLATION}>")
    return F.when(record_is_bad(e, schema), F.filter(F.array(*checks), lambda x: x.isNotNull())).otherwise(empty)


def _one_per_element(df: DataFrame, keep: list[str], array: Column | str) -> DataFrame:
    """``keep``, ``pos`` (from 0) and the fields of each element of ``array``.

    An outer explode, since Spark filters the input of a plain one by the array's size: that
    filter moves down to the scan and there reads the JSON of every body many times over.
    """
    return df.select(*keep, F.posexplode_outer(array).alias("pos", "_e")).where("pos IS NOT NULL").select(*keep, "pos", "_e.*")


def spread(envelopes: DataFrame) -> DataFrame:
    """Spread envelopes over every core when the scan yields fewer splits than cores.

    Decoding is CPU-bound per byte, and a small raw table may arrive as a single split;
    large inputs already have many splits and are left as they are (no shuffle).
    """
    cores = envelopes.sparkSession.sparkContext.defaultParallelism
    if envelopes.rdd.getNumPartitions() < cores:
        return envelopes.repartition(cores)
    return envelopes


def envelope_reason(body: Column, records: Column) -> Column:
    """First reason that keeps an envelope from loading, NULL when it has ``records``."""
    objects = J.results_objects(body)
    return (
        F.when(records.isNotNull(), None)
        .when(F.coalesce(F.rlike(body, F.lit(r"^\s*$")), F.lit(True)), "empty_body")
        .when(~J.is_json(body), "broken_json")
        .when(objects.isNull(), "no_results")
        .when(F.exists(objects, lambda is_object: ~is_object), "null_record")
        .otherwise("type_mismatch")
    )


def with_validity(envelopes: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_records`` (see ``with_records``) and ``reason``, NULL when the envelope is valid."""
    return with_records(envelopes, body_col).withColumn("reason", envelope_reason(F.col(body_col), F.col("_records")))


def validate_envelopes(envelopes: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per envelope: ``object_key, valid, reason`` (reason NULL when valid)."""
    return with_validity(envelopes, body_col).select("object_key", F.col("reason").isNull().alias("valid"), "reason")


def valid_records(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed records of valid envelopes only, with ``object_key, pos`` and any ``keep`` columns."""
    keep = ["object_key", *[k for k in (keep or []) if k != "object_key"]]
    return _one_per_element(with_records(envelopes), keep, "_records")


def explode_elements(envelopes: DataFrame, keep: list[str] | None = None, body_col: str = "body") -> DataFrame:
    """One row per results element of any body that is JSON: ``keep`` columns, ``pos`` (from 0),
    ``text`` (its JSON text, NULL for null) and ``is_object``."""
    keep, body = keep or ["object_key"], F.col(body_col)
    texts = F.when(J.is_json(body), J.results_texts(body))
    arrays = envelopes.select(*keep, texts.alias("text"), J.results_objects(body).alias("is_object"))
    return _one_per_element(arrays, keep, F.arrays_zip("text", "is_object"))


def explode_results(envelopes: DataFrame, rejected: Observation | None = None) -> DataFrame:
    """Rows ``object_key, pos, email, is_null`` for every results element, in order.

    Bodies that are empty, broken, not objects or lack a results array give no rows; their
    number is recorded in ``rejected`` (metric ``rejected``) when the result is computed.
    """
    if rejected is not None:
        usable = J.is_json(F.col("body")) & J.results_objects(F.col("body")).isNotNull()
        envelopes = envelopes.withColumn("_usable", usable).observe(
            rejected, F.count_if(~F.col("_usable")).alias("rejected"), F.count(F.lit(1)).alias("bodies")
        )
    elements = explode_elements(envelopes.withColumn("_text", J.mark_fractions(F.col("body"))), body_col="_text")
    email = F.from_json(F.when(F.col("is_object"), F.col("text")), "email string", J.STRICT)["email"]
    return elements.select("object_key", "pos", J.unmark(email).alias("email"), F.col("text").isNull().alias("is_null"))


def type_records(envelopes: DataFrame, keep: list[str] | None = None, schema: T.StructType = contract.PERSON_SCHEMA) -> DataFrame:
    """Typed records of every envelope with a results array.

    Columns: ``keep`` (default ``object_key``), ``pos``, the person fields of the contract
    at top level, ``is_object`` and ``corrupt`` (the element is not an object or breaks the
    schema). Integer fields that hold anything but a 32-bit integer, and struct fields that
    hold anything but an object, are NULL.
    """
    keep = keep or ["object_key"]
    # Elements of valid envelopes are typed already, those of others are read one by one.
    rest = F.when(F.col("_records").isNull(), J.mark_fractions(F.col("body")))
    texts = F.when(J.is_json(F.col("_rest")), J.results_texts(F.col("_rest")))
    read = with_records(envelopes).withColumn("_rest", rest)
    read = read.select(*keep, "_records", texts.alias("text"), J.results_objects(F.col("_rest")).alias("is_object"))
    good = F.transform("_records", lambda r: F.struct(r.alias("p"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("is_object")))
    others = F.transform(
        F.arrays_zip("text", "is_object"), lambda e: F.struct(F.lit(None).cast(schema).alias("p"), e["text"].alias("text"), e["is_object"].alias("is_object"))
    )
    one = _one_per_element(read, keep, F.coalesce(good, others))
    flagged = T.StructType([*schema.fields, T.StructField("_corrupt", T.StringType())])
    one = one.withColumn("_read", F.from_json(F.when(F.col("is_object"), F.col("text")), flagged, J.STRICT))
    person = F.coalesce("p", F.when(F.col("_read").isNotNull(), _plain(F.col("_read"), schema)))
    corrupt = ~F.col("is_object") | F.col("_read._corrupt").isNotNull()
    return one.select(*keep, "pos", person.alias("_p"), "is_object", corrupt.alias("corrupt")).select(*keep, "pos", "_p.*", "is_object", "corrupt")


def apply_schema(envelopes: DataFrame) -> DataFrame:
    """Typed view of the raw records: integer leaves, postcode, e-mail and the corrupt flag."""
    typed = type_records(envelopes)
    return typed.select(
        "object_key",
        "pos",
        F.col("location.street.number").alias("street_number"),
        F.col("dob.age").alias("dob_age"),
        F.col("registered.age").alias("registered_age"),
        F.col("location.postcode").alias("postcode"),
        "email",
        "corrupt",
    )


def field_type_violations(envelopes: DataFrame) -> DataFrame:
    """Schema violations by dotted path and JSON kind found: ``violations`` and ``objects``.

    Elements that are not objects are not field violations (they are null records).
    """
    invalid = with_records(envelopes).withColumn("_rest", F.when(F.col("_records").isNull(), F.col("body")))
    elements = explode_elements(invalid, body_col="_rest").where("is_object").withColumn("_e", F.try_parse_json("text"))
    found = elements.select("object_key", F.explode(record_violations(F.col("_e"))).alias("x"))
    return found.groupBy(F.col("x.path").alias("path"), F.col("x.found_kind").alias("found_kind")).agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct("object_key").alias("objects"),
    )


def undeclared_keys(e: Column, schema: T.StructType = contract.PERSON_SCHEMA) -> Column:
    """Outermost key paths of an object element that the schema does not declare.

    Only objects the schema declares are descended into, so the outermost undeclared key
    of a path is reported and nothing below it.
    """
    def keys_of(v: Column) -> Column:
        obj = F.try_variant_get(v, "$", "map<string,variant>")
        return F.coalesce(F.map_keys(obj), F.array().cast("array<string>"))

    def walk(prefix: str, s: T.StructType) -> list[Column]:
        node = e if not prefix else J.at(e, prefix)
        declared = F.array(*[F.lit(f.name) for f in s.fields])
        here = F.transform(
            F.array_except(keys_of(node), declared),
            lambda k: F.concat(F.lit(prefix + "." if prefix else ""), k),
        )
        parts = [here]
        for f in s.fields:
            if isinstance(f.dataType, T.StructType):
                parts.extend(walk((prefix + "." if prefix else "") + f.name, f.dataType))
        return parts

    return F.flatten(F.array(*walk("", schema)))


def schema_drift_keys(envelopes: DataFrame) -> DataFrame:
    """Undeclared keys in raw records: ``path, records, objects``."""
    elements = explode_elements(envelopes).where("is_object").withColumn("_e", F.try_parse_json("text"))
    found = elements.select("object_key", "pos", F.explode(F.array_distinct(undeclared_keys(F.col("_e")))).alias("path"))
    return found.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("object_key").alias("objects"),
    )


def results_lengths(envelopes: DataFrame) -> DataFrame:
    """Per envelope whose body parses as an object: ``results_len``, ``declared`` and ``matches``.

    ``declared`` is the integer at ``info.results``; it and ``results_len`` are NULL when
    absent or of another kind.
    """
    body = F.col("body")
    counted = envelopes.where(F.rlike(body, F.lit(r"^\s*\{")) & J.is_json(body)).select(
        "object_key",
        F.size(J.results_objects(body)).alias("results_len"),
        F.from_json(body, "struct<info:struct<results:int>>", J.STRICT)["info"]["results"].alias("declared"),
    )
    same = F.coalesce(F.col("results_len") == F.col("declared"), F.lit(False))
    return counted.withColumn("matches", same)
