"""Profiles of typed person records: counts, shares, histograms and data-quality reports.

All are grouped aggregates. Spark combines them map-side before the shuffle, so a hot
group (one nationality holding a large share of rows) costs one partial row per task, not
one task holding all of its rows. Distinct counts shuffle on (group, value), which
spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall import contract
from landfall.functions.text import (
    MICROS_PER_DAY,
    email_domain,
    has_non_ascii,
    nfc,
    normalize_email,
    parse_iso_utc,
    strip_ws,
    utc_date,
)
from landfall.operators.project import flatten_people

# Order that decides which row of a person is the latest: later fetch, then later
# ingestion, then greater object key and position.
LATEST_ORDER = ["fetched_at", "ingested_at", "object_key", "pos"]
#: Rows that still tie are compared by all person fields, in this order.
PERSON_FIELDS = [f.name for f in contract.PERSON_SCHEMA.fields]


def latest_rows(records: DataFrame) -> DataFrame:
    """The latest row per non-NULL ``login.uuid``: ``uuid``, the order columns and all person fields.

    A single ``max`` per uuid: partial aggregation on the map side keeps only one candidate
    per uuid per task, however often a person repeats.
    """
    best = records.where(F.col("login.uuid").isNotNull()).groupBy(F.col("login.uuid").alias("uuid"))
    return best.agg(F.max(F.struct(*LATEST_ORDER, *PERSON_FIELDS)).alias("w")).select("uuid", "w.*")


def latest_by_uuid(records: DataFrame, payload: dict[str, Column]) -> DataFrame:
    """One row per person with ``payload`` taken from its latest row."""
    return latest_rows(records).select("uuid", *[c.alias(name) for name, c in payload.items()])


def people_by_nationality(records: DataFrame) -> DataFrame:
    """``nat, records, persons, share`` where share is records over all rows."""
    per_nat = records.groupBy("nat").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("login.uuid").alias("persons"),
    )
    # One row per nationality code: the window below sees a small, bounded set of rows.
    total = F.sum("records").over(Window.partitionBy(F.lit(1)))
    return per_nat.select("nat", "records", "persons", (F.col("records") / total).alias("share"))


def gender_by_country(records: DataFrame) -> DataFrame:
    """Distinct persons per (country, gender) of their latest row."""
    latest = latest_by_uuid(records, {"country": F.col("location.country"), "gender": F.col("gender")})
    return latest.groupBy("country", "gender").agg(F.count(F.lit(1)).alias("persons"))


def age_distribution(records: DataFrame, band: int = 10) -> DataFrame:
    """Persons per nationality and age band of ``band`` years, from their latest row."""
    latest = latest_by_uuid(records, {"age": F.col("dob.age"), "nat": F.col("nat")})
    return (
        latest.where(F.col("age").isNotNull())
        .select("nat", (F.floor(F.col("age") / band) * band).cast("int").alias("band_start"))
        .groupBy("nat", "band_start")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def registration_cohorts(records: DataFrame) -> DataFrame:
    """Persons and median registration age per registration year and nationality."""
    latest = latest_by_uuid(
        records,
        {"reg_date": F.col("registered.date"), "reg_age": F.col("registered.age"), "nat": F.col("nat")},
    )
    year = F.year(utc_date(parse_iso_utc(F.col("reg_date"))))
    return (
        latest.select(year.alias("reg_year"), "nat", "reg_age")
        .where(F.col("reg_year").isNotNull())
        .groupBy("reg_year", "nat")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.median("reg_age").cast("double").alias("median_age"),
        )
    )


def email_domain_counts(records: DataFrame) -> DataFrame:
    """Records and distinct persons per lower-cased e-mail domain."""
    return (
        records.select(email_domain(F.col("email")).alias("domain"), F.col("login.uuid").alias("uuid"))
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("uuid").alias("persons"))
    )


def location_rollup(records: DataFrame) -> DataFrame:
    """Records per (country, state, city) with subtotals and a grand total.

    ``level`` tells a subtotal (fewer levels) from a stored NULL at a finer level.
    """
    rolled = records.select(
        F.col("location.country").alias("country"),
        F.col("location.state").alias("state"),
        F.col("location.city").alias("city"),
    ).rollup("country", "state", "city").agg(
        F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(level.cast("int").alias("level"), "country", "state", "city", "records")


def null_rate_by_field(records: DataFrame) -> DataFrame:
    """Per flat column: rows, NULL count and NULL share, in one scan and one tiny shuffle."""
    flat = flatten_people(records)
    names = flat.columns
    counts = flat.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in names],
    )
    long = counts.unpivot("_rows", names, "column_name", "nulls")
    return long.select(
        "column_name",
        F.col("_rows").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        (F.col("nulls") / F.col("_rows")).alias("null_share"),
    )


def duplicate_record_rows(records: DataFrame) -> DataFrame:
    """Groups of two or more identical rows (every column, NULL equal to NULL) and their size."""
    cols = records.columns
    return (
        records.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("object_key", "pos", "ingested_at", "copies")
    )


def replayed_objects(records: DataFrame) -> DataFrame:
    """Objects written to the typed table by more than one load (distinct ``ingested_at``)."""
    return (
        records.groupBy("object_key")
        .agg(
            F.count_distinct("ingested_at").alias("loads"),
            F.count(F.lit(1)).alias("rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("loads") >= 2)
    )


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` in UTC; an anniversary at ``end`` counts."""
    sd, ed = utc_date(start), utc_date(end)
    s_tod = F.pmod(F.unix_micros(start), F.lit(MICROS_PER_DAY))
    e_tod = F.pmod(F.unix_micros(end), F.lit(MICROS_PER_DAY))
    s_key = F.struct(F.month(sd), F.dayofmonth(sd), s_tod)
    e_key = F.struct(F.month(ed), F.dayofmonth(ed), e_tod)
    return (F.year(ed) - F.year(sd) - F.when(e_key < s_key, 1).otherwise(0)).cast("int")


def dob_age_mismatch(records: DataFrame) -> DataFrame:
    """Rows whose stated age differs from the whole years between birth and fetch."""
    born = parse_iso_utc(F.col("dob.date"))
    return (
        records.select(
            "object_key",
            "pos",
            "ingested_at",
            F.col("dob.age").alias("stated"),
            whole_years(born, F.col("fetched_at")).alias("expected_age"),
        )
        .where(F.col("stated").isNotNull() & F.col("expected_age").isNotNull())
        .where(F.col("stated") != F.col("expected_age"))
    )


def email_variants(records: DataFrame) -> DataFrame:
    """Normalised e-mails that occur in two or more raw spellings."""
    return (
        records.where(F.col("email").isNotNull())
        .groupBy(normalize_email(F.col("email")).alias("email_norm"))
        .agg(F.count_distinct("email").alias("spellings"), F.count(F.lit(1)).alias("records"))
        .where(F.col("spellings") >= 2)
    )


def duplicate_usernames(records: DataFrame) -> DataFrame:
    """Usernames held by two or more distinct uuids, with persons and records."""
    return (
        records.where(F.col("login.username").isNotNull() & F.col("login.uuid").isNotNull())
        .groupBy(F.col("login.username").alias("username"))
        .agg(F.count_distinct("login.uuid").alias("persons"), F.count(F.lit(1)).alias("records"))
        .where(F.col("persons") >= 2)
    )


def top_first_names_by_nat(records: DataFrame, top: int = 5) -> DataFrame:
    """Most frequent first names per nationality among distinct persons, dense-ranked.

    Names are trimmed and put in Unicode NFC so that composed and decomposed spellings
    meet. The rank window runs over (nat, name) counts, whose size is bounded by the
    name vocabulary of one nationality, not by its row count.
    """
    latest = latest_by_uuid(records, {"first": F.col("name.first"), "nat": F.col("nat")})
    name = nfc(strip_ws(F.col("first")))
    counts = (
        latest.select("nat", name.alias("first_name"))
        .where(F.col("first_name").isNotNull() & (F.col("first_name") != ""))
        .groupBy("nat", "first_name")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    rank = F.dense_rank().over(Window.partitionBy("nat").orderBy(F.col("persons").desc()))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def offset_minutes(offset: Column) -> Column:
    """Signed minutes of a ``[+|-]H:MM`` UTC offset; NULL for any other form."""
    pattern = r"^([+-]?)(\d{1,2}):(\d{2})$"
    ok = F.coalesce(F.rlike(offset, F.lit(pattern)), F.lit(False))
    sign = F.when(F.regexp_extract(offset, pattern, 1) == "-", -1).otherwise(1)
    hours = F.regexp_extract(offset, pattern, 2).cast("int")
    minutes = F.regexp_extract(offset, pattern, 3).cast("int")
    return F.when(ok, sign * (hours * 60 + minutes)).cast("int")


def timezone_population(records: DataFrame) -> DataFrame:
    """Records and distinct descriptions per UTC offset in minutes."""
    return (
        records.select(
            offset_minutes(F.col("location.timezone.offset")).alias("offset_minutes"),
            F.col("location.timezone.description").alias("d"),
        )
        .groupBy("offset_minutes")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("d").alias("descriptions"))
    )


def people_density_grid(records: DataFrame) -> DataFrame:
    """Records and distinct persons per one-degree latitude/longitude cell."""
    lat = F.col("location.coordinates.latitude").try_cast("double")
    lon = F.col("location.coordinates.longitude").try_cast("double")
    return (
        records.select(lat.alias("lat"), lon.alias("lon"), F.col("login.uuid").alias("uuid"))
        .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
        .groupBy(F.floor("lat").cast("int").alias("lat_cell"), F.floor("lon").cast("int").alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("uuid").alias("persons"))
    )


def non_ascii_names_by_nat(records: DataFrame) -> DataFrame:
    """Records with a name outside ASCII, and the longest name in characters, per nationality."""
    first, last = F.col("name.first"), F.col("name.last")
    return records.groupBy("nat").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(has_non_ascii(first) | has_non_ascii(last)).alias("non_ascii"),
        F.max(F.greatest(F.char_length(first), F.char_length(last))).cast("int").alias("max_name_chars"),
    )


def records_by_fetch_day(records: DataFrame) -> DataFrame:
    """Rows, distinct objects and rows ingested 24 hours or more after their fetch, per UTC day."""
    late = (F.unix_micros("ingested_at") - F.unix_micros("fetched_at")) >= F.lit(MICROS_PER_DAY)
    return records.groupBy(utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("object_key").alias("objects"),
        F.count_if(late).alias("late_rows"),
    )


def users_logins_consistency(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Per username (NULL its own group): users rows, logins rows and whether they agree.

    A union followed by one aggregate instead of a full outer join: NULL usernames group
    together, and each side is combined map-side before the single shuffle.
    """
    tagged = users.select("username", F.lit(1).alias("u"), F.lit(0).alias("l")).unionByName(
        logins.select("username", F.lit(0).alias("u"), F.lit(1).alias("l"))
    )
    return (
        tagged.groupBy("username")
        .agg(F.sum("u").cast("long").alias("user_rows"), F.sum("l").cast("long").alias("login_rows"))
        .withColumn("consistent", F.col("user_rows") == F.col("login_rows"))
    )
