"""A direct, single-process reading of the envelope rules, used only to check the Spark jobs.

Bodies are parsed with the standard ``json`` module and walked by hand; nothing here is
shared with the library.
"""

from __future__ import annotations

import json

INT_FIELDS = {"location.street.number", "dob.age", "registered.age"}
STRUCTS = {
    "": ["gender", "name", "location", "email", "login", "dob", "registered", "phone", "cell", "id", "picture", "nat"],
    "name": ["title", "first", "last"],
    "location": ["street", "city", "state", "country", "postcode", "coordinates", "timezone"],
    "location.street": ["number", "name"],
    "location.coordinates": ["latitude", "longitude"],
    "location.timezone": ["offset", "description"],
    "login": ["uuid", "username", "password", "salt", "md5", "sha1", "sha256"],
    "dob": ["date", "age"],
    "registered": ["date", "age"],
    "id": ["name", "value"],
    "picture": ["large", "medium", "thumbnail"],
}


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def parse(body: str):
    """(ok, value) of a body."""
    if body is None or body.strip() == "":
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def violations(elem: dict, prefix: str = "") -> list[tuple[str, str]]:
    out = []
    for name in STRUCTS[prefix]:
        path = f"{prefix}.{name}" if prefix else name
        if name not in elem:
            continue
        v = elem[name]
        if path in STRUCTS:
            if v is None:
                continue
            if isinstance(v, dict):
                out.extend(violations(v, path))
            else:
                out.append((path, kind(v)))
        elif path in INT_FIELDS:
            if v is None:
                continue
            if not (isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31):
                out.append((path, kind(v)))
    return out


def reason(body: str):
    if body is None or body.strip() == "":
        return "empty_body"
    ok, v = parse(body)
    if not ok:
        return "broken_json"
    if not isinstance(v, dict) or not isinstance(v.get("results"), list):
        return "no_results"
    res = v["results"]
    if any(not isinstance(e, dict) for e in res):
        return "null_record"
    if any(violations(e) for e in res):
        return "type_mismatch"
    return None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def get(elem, path):
    cur = elem
    for part in path.split("."):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(part)
    return cur


LOADED = [
    ("gender", "gender"), ("first_name", "name.first"), ("last_name", "name.last"),
    ("title", "name.title"), ("email", "email"), ("username", "login.username"),
    ("street_name", "location.street.name"), ("street_number", "location.street.number"),
    ("city", "location.city"), ("state", "location.state"), ("country", "location.country"),
    ("postcode", "location.postcode"), ("phone", "phone"), ("cell", "cell"),
]


def load_rows(envelopes):
    """(object_key, pos, 14 loaded values) for every element of every valid envelope."""
    out = []
    for key, body in envelopes:
        if reason(body) is not None:
            continue
        for pos, e in enumerate(json.loads(body)["results"]):
            out.append((key, pos, *[text(get(e, p)) for _, p in LOADED]))
    return out


def results_of(body):
    ok, v = parse(body)
    if ok and isinstance(v, dict) and isinstance(v.get("results"), list):
        return v["results"]
    return None
