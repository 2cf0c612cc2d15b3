"""Envelope edge cases on small made-up bodies: validity, typing and the loaded values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.operators import decode

# Made-up response bodies for the test, each paired with the reason it must get (None: valid).
CASES = [
    ("empty_results", '{"results":[]}', None),
    ("one_empty_record", '{"results":[{}]}', None),
    ("unknown_keys", '{"results":[{"Gender":"x","extra":1}],"info":{}}', None),
    ("number_postcode", '{"results":[{"location":{"postcode":12345}}]}', None),
    ("zero_postcode", '{"results":[{"location":{"postcode":"01234"}}]}', None),
    ("null_street", '{"results":[{"location":{"street":{"number":7}}},{}]}', None),
    ("nulls_everywhere", '{"results":[{"name":null,"dob":{"age":null},"location":{"street":null}}]}', None),
    ("string_age", '{"results":[{"dob":{"age":"12"}}]}', "type_mismatch"),
    ("fraction_age", '{"results":[{"dob":{"age":12.0}}]}', "type_mismatch"),
    ("overflow_age", '{"results":[{"dob":{"age":3000000000}}]}', "type_mismatch"),
    ("max_int_age", '{"results":[{"dob":{"age":2147483647}}]}', None),
    ("scalar_name", '{"results":[{"name":"x"}]}', "type_mismatch"),
    ("array_name", '{"results":[{"name":["a","b","c"]}]}', "type_mismatch"),
    ("bool_street", '{"results":[{"location":{"street":true}}]}', "type_mismatch"),
    ("null_record", '{"results":[null]}', "null_record"),
    ("scalar_record", '{"results":[{"gender":"f"}, 5]}', "null_record"),
    ("no_results", '{"error":"x"}', "no_results"),
    ("null_results", '{"results":null}', "no_results"),
    ("object_results", '{"results":{"a":1}}', "no_results"),
    ("array_body", "[1,2]", "no_results"),
    ("json_null", "null", "no_results"),
    ("broken", '{"results":[{"gender":', "broken_json"),
    ("blank", "  \n ", "empty_body"),
    ("empty", "", "empty_body"),
    ("more_text", '{"results":[]} {}', "broken_json"),
    ("closing_bracket", '{"results":[]}]', "broken_json"),
    ("two_values", '{"results":[]},{"results":[]}', "broken_json"),
    ("single_quotes", "{'results':[]}", "broken_json"),
    ("not_a_number", '{"results":[{"phone":NaN}]}', "broken_json"),
    ("leading_zero", '{"results":[{"phone":01.5}]}', "broken_json"),
    ("stray_quote", '{"results":[{"phone":1.5}]}"', "broken_json"),
    ("object_in_text", '{"results":["{}", "{\\"gender\\":\\"x\\"}"]}', "null_record"),
    ("text_body", '"{\\"results\\":[]}"', "no_results"),
    ("repeated_keys", '{"results":null,"results":[{"gender":"a","gender":"b"}]}', None),
    ("repeated_results", '{"results":[{}],"results":null}', "no_results"),
    ("exponent_age", '{"results":[{"dob":{"age":1e1}}]}', "type_mismatch"),
    ("pretty", '{\n  "results": [\n    {"gender": "female"}\n  ]\n}', None),
]


@pytest.fixture(scope="module")
def envelopes(spark):
    return spark.createDataFrame([(k, b) for k, b, _ in CASES], "object_key string, body string")


def test_reasons(envelopes):
    got = {r.object_key: (r.valid, r.reason) for r in decode.validate_envelopes(envelopes).collect()}
    assert got == {k: (reason is None, reason) for k, _, reason in CASES}


def test_bodies_of_any_size_load(spark):
    more = F.repeat(F.col("id").cast("string"), 135 << 20)
    body = F.concat(F.lit('{"results":[{"gender":"x","more":"'), more, F.lit('"}]}'))
    env = spark.range(5, 6).select(F.lit("big").alias("object_key"), body.alias("body"))
    assert decode.valid_records(env).select("gender").first().gender == "x"


def test_apply_schema_marks_corrupt_records_and_nulls_bad_ints(spark, envelopes):
    got = {
        (r.object_key, r.pos): (r.dob_age, r.corrupt)
        for r in decode.apply_schema(envelopes).collect()
    }
    assert got[("string_age", 0)] == (None, True)
    assert got[("overflow_age", 0)] == (None, True)
    assert got[("max_int_age", 0)] == (2147483647, False)
    assert got[("null_record", 0)] == (None, True)
    assert got[("scalar_record", 0)] == (None, False)
    assert got[("scalar_record", 1)] == (None, True)
    assert ("broken", 0) not in got


def test_field_violations_name_the_path_and_kind(spark, envelopes):
    got = {(r.path, r.found_kind): r.violations for r in decode.field_type_violations(envelopes).collect()}
    assert got == {
        ("dob.age", "string"): 1,
        ("dob.age", "number"): 3,
        ("name", "string"): 1,
        ("name", "array"): 1,
        ("location.street", "boolean"): 1,
    }


def test_explode_counts_rejected_bodies(spark, envelopes):
    from pyspark.sql import Observation

    obs = Observation("rejected-test")
    rows = decode.explode_results(envelopes, obs).collect()
    rejected = sum(1 for _, b, r in CASES if r in ("no_results", "broken_json", "empty_body"))
    assert obs.get["rejected"] == rejected
    assert sum(1 for r in rows if r.is_null) == 1
