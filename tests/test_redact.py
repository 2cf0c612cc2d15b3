"""Redacted bodies against a rewrite of the parsed value, on given tables and made-up texts."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.operators.redact import SECRETS, redacted
from landfall.plans import raw

RECORD = '{"login" : {"uuid":"u","password":"p{,}\\"]","salt":null,"Password":"stays","md5":{"a":[1]},"password":2}, "n":%s}'


def without_secrets(value):
    """(value, records changed) by way of the parsed value."""
    count = 0
    if isinstance(value, dict) and isinstance(value.get("results"), list):
        for record in value["results"]:
            if isinstance(record, dict) and isinstance(record.get("login"), dict) and SECRETS & set(record["login"]):
                record["login"] = {k: v for k, v in record["login"].items() if k not in SECRETS}
                count += 1
    return value, count


# Made-up bodies: long numbers, escapes, repeated members, objects that are no records, broken text.
@pytest.mark.parametrize("body", [
    '{"results":[' + RECORD % "123456789012345678901234567890" + "," + RECORD % "1.50" + ']}',
    '{"info":{"login":{"password":1}},"results":[null,5,"x",[{"login":{"salt":1}}],{"login":"x"},{"login":{}},{}]}',
    '[{"results":[{"login":{"salt":1}}]}]', '{"results":{"login":{"salt":1}}}', ' "text" ', "5", "null", "[]", "{}",
    '{"results":[{"login":{"pass\\u0077ord":"escaped name","sha256":"","x":"\\ud800 \\u00e9"}}]}',
    '\n{ "results" : [ { "login" : { "sha1" : 1 , "uuid" : 2 , "md5" : 3 } , "z" : 1e400 } ] , "more" : [ ] }\n',
])
def test_only_secrets_go(body):
    text, count = redacted(body)
    value, want = without_secrets(json.loads(body, parse_int=str, parse_float=str))
    assert json.loads(text, parse_int=str, parse_float=str) == value and count == want
    assert redacted(text) == (text, 0)


@pytest.mark.parametrize("body", [None, "", " ", "{", '{"results":[]} x', '{"a":NaN}', "[1,]", '{"a":01}', "[" * 200_000])
def test_text_that_is_not_json_is_withheld(body):
    assert redacted(body) == (None, None)


def test_repeated_members_hide_nothing():
    text, count = redacted('{"results":[{"login":{"password":1}}],"results":[{"login":{"salt":2},"login":{"md5":3,"md5":4}}]}')
    assert text == '{"results":[{"login":{}}],"results":[{"login":{},"login":{}}]}' and count == 2


names = st.sampled_from(["results", "login", "password", "salt", "uuid", "é"])
values = st.recursive(st.none() | st.booleans() | st.integers() | st.text(), lambda v: st.lists(v, max_size=4) | st.dictionaries(names, v, max_size=4), max_leaves=20)
logins = st.dictionaries(names, values, max_size=5)
records = st.dictionaries(names, values, max_size=3) | st.builds(lambda v: {"login": v}, logins) | values


@settings(max_examples=300, deadline=None)
@given(st.builds(lambda r: {"results": r}, st.lists(records, max_size=4)) | values, st.sampled_from([None, 1]), st.booleans())
def test_any_value(value, indent, ascii_only):
    text, count = redacted(json.dumps(value, indent=indent, ensure_ascii=ascii_only))
    assert (json.loads(text), count) == without_secrets(value)


def test_redact_raw_credentials(spark, tables_dir):
    bodies = {r.object_key: r.body for r in spark.read.parquet(f"{tables_dir}/raw_envelopes.parquet").collect()}
    got = raw.redact_raw_credentials(spark, tables_dir).collect()
    assert len(got) == len(bodies) and any(r.redacted for r in got)
    for r in got:
        try:
            value, count = without_secrets(json.loads(bodies[r.object_key]))
        except ValueError:
            assert (r.body, r.redacted) == (None, None)
        else:
            assert (json.loads(r.body), r.redacted) == (value, count)
