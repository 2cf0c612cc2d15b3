"""The person-record contract: nested schema, flat column names and the four published tables.

Everything here is data, not logic. Operators take these values as defaults so that a
different API contract can be plugged in without touching the code that applies it.
"""

from __future__ import annotations

from pyspark.sql import types as T

def _s(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


# Nested person record as delivered by the people API, every field nullable.
PERSON_SCHEMA: T.StructType = T.StructType([
    _f("gender", T.StringType()),
    _f("name", _s("title", "first", "last")),
    _f("location", T.StructType([
        _f("street", T.StructType([_f("number", T.IntegerType()), _f("name", T.StringType())])),
        _f("city", T.StringType()),
        _f("state", T.StringType()),
        _f("country", T.StringType()),
        _f("postcode", T.StringType()),
        _f("coordinates", _s("latitude", "longitude")),
        _f("timezone", _s("offset", "description")),
    ])),
    _f("email", T.StringType()),
    _f("login", _s("uuid", "username", "password", "salt", "md5", "sha1", "sha256")),
    _f("dob", T.StructType([_f("date", T.StringType()), _f("age", T.IntegerType())])),
    _f("registered", T.StructType([_f("date", T.StringType()), _f("age", T.IntegerType())])),
    _f("phone", T.StringType()),
    _f("cell", T.StringType()),
    _f("id", _s("name", "value")),
    _f("picture", _s("large", "medium", "thumbnail")),
    _f("nat", T.StringType()),
])

# Flat column name for each nested leaf, in output order. The names are the published
# contract and follow no single rule (location and coordinates prefixes are dropped,
# the timezone description doubles its prefix), so they are listed rather than derived.
FLAT_COLUMNS: list[tuple[str, str]] = [
    ("gender", "gender"),
    ("name.title", "name_title"),
    ("name.first", "name_first"),
    ("name.last", "name_last"),
    ("location.street.number", "street_number"),
    ("location.street.name", "street_name"),
    ("location.city", "city"),
    ("location.state", "state"),
    ("location.country", "country"),
    ("location.postcode", "postcode"),
    ("location.coordinates.latitude", "latitude"),
    ("location.coordinates.longitude", "longitude"),
    ("location.timezone.offset", "timezone_offset"),
    ("location.timezone.description", "timezone_timezone_description"),
    ("email", "email"),
    ("login.uuid", "login_uuid"),
    ("login.username", "login_username"),
    ("login.password", "login_password"),
    ("login.salt", "login_salt"),
    ("login.md5", "login_md5"),
    ("login.sha1", "login_sha1"),
    ("login.sha256", "login_sha256"),
    ("dob.date", "dob_date"),
    ("dob.age", "dob_age"),
    ("registered.date", "registered_date"),
    ("registered.age", "registered_age"),
    ("phone", "phone"),
    ("cell", "cell"),
    ("id.name", "id_name"),
    ("id.value", "id_value"),
    ("picture.large", "picture_large"),
    ("picture.medium", "picture_medium"),
    ("picture.thumbnail", "picture_thumbnail"),
    ("nat", "nat"),
]

# Published tables: (output column, flat source column), in output order.
USERS_COLUMNS: list[tuple[str, str]] = [
    ("gender", "gender"),
    ("first_name", "name_first"),
    ("last_name", "name_last"),
    ("title", "name_title"),
    ("email", "email"),
    ("username", "login_username"),
]
ADDRESSES_COLUMNS: list[tuple[str, str]] = [
    ("street_name", "street_name"),
    ("street_number", "street_number"),
    ("city", "city"),
    ("state", "state"),
    ("country", "country"),
    ("postcode", "postcode"),
]
LOGINS_COLUMNS: list[tuple[str, str]] = [("username", "login_username")]
CONTACTS_COLUMNS: list[tuple[str, str]] = [("phone", "phone"), ("cell", "cell")]

# Publication order matters for the all-or-nothing protocol: the last table is written last.
PUBLISHED_TABLES: dict[str, list[tuple[str, str]]] = {
    "users": USERS_COLUMNS,
    "addresses": ADDRESSES_COLUMNS,
    "logins": LOGINS_COLUMNS,
    "contacts": CONTACTS_COLUMNS,
}

# The combined load row: lineage plus every loaded value once (logins repeats users.username).
LOADED_COLUMNS: list[str] = [
    "gender", "first_name", "last_name", "title", "email", "username",
    "street_name", "street_number", "city", "state", "country", "postcode",
    "phone", "cell",
]


def leaf_paths(schema: T.StructType = PERSON_SCHEMA, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """All scalar leaves of a nested schema as (dotted path, type), depth first."""
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path + "."))
        else:
            out.append((path, field.dataType))
    return out


def object_paths(schema: T.StructType = PERSON_SCHEMA, prefix: str = "") -> list[str]:
    """Dotted paths of every struct field, parents before children."""
    out: list[str] = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            path = f"{prefix}{field.name}"
            out.append(path)
            out.extend(object_paths(field.dataType, path + "."))
    return out


def integer_paths(schema: T.StructType = PERSON_SCHEMA) -> list[str]:
    """Dotted paths of the 32-bit integer leaves."""
    return [p for p, t in leaf_paths(schema) if isinstance(t, T.IntegerType)]


def declared_paths(schema: T.StructType = PERSON_SCHEMA) -> list[str]:
    """Every declared path, structs and leaves alike."""
    return object_paths(schema) + [p for p, _ in leaf_paths(schema)]
