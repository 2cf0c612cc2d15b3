"""Column functions on small made-up values, including session time-zone independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from landfall.functions.text import batch_id_of, email_domain, normalize_email, nfc, utc_date
from landfall.operators.profile import offset_minutes, whole_years
from landfall.sources.raw_zone import key_batch_id


def _one(spark, col, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(col(F.col("v")).alias("r")).first().r


def test_utc_date_and_batch_id_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 5, 30, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one(spark, utc_date, ts, "timestamp") == dt.date(2026, 5, 30)
            assert _one(spark, batch_id_of, ts, "timestamp") == "20260530"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_offset_minutes(spark):
    cases = {"+5:30": 330, "-2:00": -120, "0:00": 0, "5:45": 345, "+12:00": 720, "-11:45": -705,
             "UTC": None, "+5": None, "": None, "+5:3": None, None: None}
    for text, want in cases.items():
        assert _one(spark, offset_minutes, text, "string") == want, text


def test_email_domain_and_normal_form(spark):
    assert _one(spark, email_domain, " Jane.Doe@Example.COM ", "string") == "example.com"
    assert _one(spark, email_domain, "a@b@Mail.Test", "string") == "mail.test"
    assert _one(spark, email_domain, "no-at-sign", "string") is None
    assert _one(spark, email_domain, None, "string") is None
    assert _one(spark, normalize_email, "\tÉLISE@Example.org \n", "string") == "élise@example.org"


def test_nfc_joins_composed_and_decomposed_accents(spark):
    decomposed = "Zoe\u0301"
    assert _one(spark, nfc, decomposed, "string") == "Zo\u00e9"
    assert _one(spark, nfc, None, "string") is None


def test_whole_years_counts_an_anniversary_at_the_instant(spark):
    def years(born, at):
        df = spark.createDataFrame([(born, at)], "b timestamp, a timestamp")
        return df.select(whole_years(F.col("b"), F.col("a")).alias("y")).first().y

    utc = dt.timezone.utc
    born = dt.datetime(1990, 6, 15, 12, 0, tzinfo=utc)
    assert years(born, dt.datetime(2026, 6, 15, 12, 0, tzinfo=utc)) == 36
    assert years(born, dt.datetime(2026, 6, 15, 11, 59, tzinfo=utc)) == 35
    assert years(born, dt.datetime(2026, 1, 1, tzinfo=utc)) == 35


def test_batch_id_from_object_keys(spark):
    assert _one(spark, key_batch_id, "raw/batch_id=20260501/people-02714de27a00002c.json", "string") == "20260501"
    assert _one(spark, key_batch_id, "raw_data/people_data2026-03-06 03:27:40.000032.json", "string") == "20260306"
    assert _one(spark, key_batch_id, "elsewhere/object.json", "string") is None
