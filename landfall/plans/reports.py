"""Report jobs over the service's tables, each a ``(spark, tables_dir) -> DataFrame``.

The SQL constants state the same results in DuckDB SQL over the tables registered as
views by name (session time zone UTC); the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import approx, ledger, profile, raw, requests
from landfall.operators.project import project_logins, project_users
from landfall.plans.people import LATEST_PERSON_SQL
from landfall.sources.tables import API_FETCHES, LOAD_ATTEMPTS, PERSON_RECORDS, RAW_ENVELOPES, read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# --- person profiles -------------------------------------------------------------------


def people_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct persons and share of all rows per nationality code."""
    return profile.people_by_nationality(_t(spark, tables_dir, PERSON_RECORDS))


def gender_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender split of distinct persons per country, each person counted once."""
    return profile.gender_by_country(_t(spark, tables_dir, PERSON_RECORDS))


def age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per nationality in ten-year age bands."""
    return profile.age_distribution(_t(spark, tables_dir, PERSON_RECORDS))


def registration_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons and median registration age per registration year and nationality."""
    return profile.registration_cohorts(_t(spark, tables_dir, PERSON_RECORDS))


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and persons per e-mail domain."""
    return profile.email_domain_counts(_t(spark, tables_dir, PERSON_RECORDS))


def location_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per country, state and city with subtotals and a grand total."""
    return profile.location_rollup(_t(spark, tables_dir, PERSON_RECORDS))


def null_rate_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values of every flat person column."""
    return profile.null_rate_by_field(_t(spark, tables_dir, PERSON_RECORDS))


def duplicate_record_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the typed table that are complete copies of another row."""
    return profile.duplicate_record_rows(_t(spark, tables_dir, PERSON_RECORDS))


def replayed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose records were written to the typed table by more than one load."""
    return profile.replayed_objects(_t(spark, tables_dir, PERSON_RECORDS))


def dob_age_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose stated age disagrees with their birth date at fetch time."""
    return profile.dob_age_mismatch(_t(spark, tables_dir, PERSON_RECORDS))


def email_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails written in several forms that differ only by case or edge blanks."""
    return profile.email_variants(_t(spark, tables_dir, PERSON_RECORDS))


def duplicate_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames shared by different persons."""
    return profile.duplicate_usernames(_t(spark, tables_dir, PERSON_RECORDS))


def top_first_names_by_nat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent first names per nationality, ties kept."""
    return profile.top_first_names_by_nat(_t(spark, tables_dir, PERSON_RECORDS))


def timezone_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per UTC offset in minutes."""
    return profile.timezone_population(_t(spark, tables_dir, PERSON_RECORDS))


def people_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per one-degree latitude/longitude cell."""
    return profile.people_density_grid(_t(spark, tables_dir, PERSON_RECORDS))


def non_ascii_names_by_nat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per nationality with names outside ASCII."""
    return profile.non_ascii_names_by_nat(_t(spark, tables_dir, PERSON_RECORDS))


def records_by_fetch_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per fetch day and how many arrived a day or more late."""
    return profile.records_by_fetch_day(_t(spark, tables_dir, PERSON_RECORDS))


def users_logins_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do users and logins rows agree per username?"""
    records = _t(spark, tables_dir, PERSON_RECORDS)
    return profile.users_logins_consistency(project_users(records), project_logins(records))


# --- approximate profiles --------------------------------------------------------------


def approx_distinct_people_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct persons fetched per day."""
    return approx.approx_distinct_people_per_day(_t(spark, tables_dir, PERSON_RECORDS))


def approx_distinct_usernames_by_nat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct usernames per nationality."""
    return approx.approx_distinct_usernames_by_nat(_t(spark, tables_dir, PERSON_RECORDS))


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles per nationality."""
    return approx.approx_age_quantiles(_t(spark, tables_dir, PERSON_RECORDS))


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding at least 0.1% of the records."""
    return approx.heavy_hitter_cities(_t(spark, tables_dir, PERSON_RECORDS), 0.001)


def nat_sample_for_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% sample of records in every nationality, for manual review."""
    records = _t(spark, tables_dir, PERSON_RECORDS)
    return approx.stratified_sample(records, "nat", 0.01).select("object_key", "pos", "nat")


# --- request log and raw zone ----------------------------------------------------------


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily request outcomes by class."""
    return requests.fetch_failure_summary(_t(spark, tables_dir, API_FETCHES))


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retries and landings per scheduled run."""
    return requests.retry_outcomes(_t(spark, tables_dir, API_FETCHES))


def daily_run_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each scheduled run's people reached the typed table, when, and where they were lost."""
    return requests.run_delivery(*[_t(spark, tables_dir, t) for t in (API_FETCHES, LOAD_ATTEMPTS, PERSON_RECORDS)])


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of request duration per day."""
    return requests.fetch_latency_percentiles(_t(spark, tables_dir, API_FETCHES))


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from request to landing per object."""
    return requests.landing_lag(_t(spark, tables_dir, RAW_ENVELOPES), _t(spark, tables_dir, API_FETCHES))


def fetch_land_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request log against raw zone, key by key."""
    return requests.fetch_land_reconciliation(
        _t(spark, tables_dir, API_FETCHES), _t(spark, tables_dir, RAW_ENVELOPES)
    )


def raw_zone_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes and records per raw-zone batch date."""
    return raw.raw_zone_inventory(_t(spark, tables_dir, RAW_ENVELOPES))


def duplicate_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw objects with byte-identical bodies."""
    return raw.duplicate_envelopes(_t(spark, tables_dir, RAW_ENVELOPES))


def load_state_by_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load state of every raw object from the attempt ledger."""
    return ledger.load_state_by_object(_t(spark, tables_dir, RAW_ENVELOPES), _t(spark, tables_dir, LOAD_ATTEMPTS))


def orphan_load_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts naming absent objects or never finished."""
    return ledger.orphan_load_attempts(_t(spark, tables_dir, RAW_ENVELOPES), _t(spark, tables_dir, LOAD_ATTEMPTS))


# --- reference results in DuckDB SQL ---------------------------------------------------

PEOPLE_BY_NATIONALITY_SQL = """
SELECT nat, count(*) AS records, count(DISTINCT login.uuid) AS persons,
       count(*) / sum(count(*)) OVER () AS share
FROM person_records GROUP BY nat
"""

GENDER_BY_COUNTRY_SQL = f"""
SELECT location.country AS country, gender, count(*) AS persons
FROM ({LATEST_PERSON_SQL}) GROUP BY 1, 2
"""

AGE_BANDS_SQL = f"""
SELECT nat, CAST(floor(dob.age / 10) * 10 AS INTEGER) AS band_start, count(*) AS persons
FROM ({LATEST_PERSON_SQL}) WHERE dob.age IS NOT NULL GROUP BY 1, 2
"""

REGISTRATION_COHORTS_SQL = f"""
SELECT year(timezone('UTC', try_cast(registered.date AS TIMESTAMPTZ))) AS reg_year, nat,
       count(*) AS persons, CAST(median(registered.age) AS DOUBLE) AS median_age
FROM ({LATEST_PERSON_SQL})
WHERE try_cast(registered.date AS TIMESTAMPTZ) IS NOT NULL
GROUP BY 1, 2
"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT lower(trim(split_part(email, '@', -1))) AS domain, count(*) AS records,
       count(DISTINCT login.uuid) AS persons
FROM person_records WHERE email LIKE '%@%' GROUP BY 1
"""

LOCATION_ROLLUP_SQL = """
SELECT CAST(3 - (CASE WHEN grouping(location.country) = 1 THEN 1 ELSE 0 END)
              - (CASE WHEN grouping(location.state) = 1 THEN 1 ELSE 0 END)
              - (CASE WHEN grouping(location.city) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
       location.country AS country, location.state AS state, location.city AS city, count(*) AS records
FROM person_records
GROUP BY ROLLUP (location.country, location.state, location.city)
"""

DUPLICATE_RECORD_ROWS_SQL = """
SELECT object_key, pos, ingested_at, count(*) AS copies
FROM person_records
GROUP BY object_key, pos, fetched_at, ingested_at, gender, name, location, email, login, dob,
         registered, phone, cell, id, picture, nat
HAVING count(*) >= 2
"""

REPLAYED_OBJECTS_SQL = """
SELECT object_key, count(DISTINCT ingested_at) AS loads, count(*) AS rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM person_records GROUP BY 1 HAVING count(DISTINCT ingested_at) >= 2
"""

DOB_AGE_MISMATCH_SQL = """
WITH t AS (
  SELECT object_key, pos, ingested_at, dob.age AS stated, timezone('UTC', fetched_at) AS f,
         timezone('UTC', try_cast(dob.date AS TIMESTAMPTZ)) AS d
  FROM person_records)
SELECT object_key, pos, ingested_at, stated,
       CAST(year(f) - year(d) - CASE WHEN strftime(f, '%m%d%H%M%S.%f') < strftime(d, '%m%d%H%M%S.%f')
                                     THEN 1 ELSE 0 END AS INTEGER) AS expected_age
FROM t WHERE d IS NOT NULL AND stated IS NOT NULL
  AND stated <> year(f) - year(d) - CASE WHEN strftime(f, '%m%d%H%M%S.%f') < strftime(d, '%m%d%H%M%S.%f')
                                         THEN 1 ELSE 0 END
"""

EMAIL_VARIANTS_SQL = """
SELECT lower(trim(email)) AS email_norm, count(DISTINCT email) AS spellings, count(*) AS records
FROM person_records WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2
"""

DUPLICATE_USERNAMES_SQL = """
SELECT login.username AS username, count(DISTINCT login.uuid) AS persons, count(*) AS records
FROM person_records WHERE login.username IS NOT NULL AND login.uuid IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT login.uuid) >= 2
"""

TOP_FIRST_NAMES_SQL = f"""
WITH p AS (SELECT nat, nfc_normalize(trim(name.first)) AS first_name
           FROM ({LATEST_PERSON_SQL})),
c AS (SELECT nat, first_name, count(*) AS persons FROM p
      WHERE first_name IS NOT NULL AND first_name <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY nat ORDER BY persons DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

TIMEZONE_POPULATION_SQL = """
WITH t AS (
  SELECT location.timezone."offset" AS o, location.timezone.description AS d FROM person_records)
SELECT CASE WHEN regexp_matches(o, '^[+-]?\\d{1,2}:\\d{2}$') THEN
         CAST((CASE WHEN starts_with(o, '-') THEN -1 ELSE 1 END) *
              (CAST(regexp_extract(o, '(\\d{1,2}):(\\d{2})', 1) AS INTEGER) * 60 +
               CAST(regexp_extract(o, '(\\d{1,2}):(\\d{2})', 2) AS INTEGER)) AS INTEGER) END AS offset_minutes,
       count(*) AS records, count(DISTINCT d) AS descriptions
FROM t GROUP BY 1
"""

DENSITY_GRID_SQL = """
WITH t AS (
  SELECT try_cast(location.coordinates.latitude AS DOUBLE) AS lat,
         try_cast(location.coordinates.longitude AS DOUBLE) AS lon, login.uuid AS uuid
  FROM person_records)
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lon) AS INTEGER) AS lon_cell,
       count(*) AS records, count(DISTINCT uuid) AS persons
FROM t WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
"""

NON_ASCII_NAMES_SQL = """
SELECT nat, count(*) AS records,
       count(*) FILTER (WHERE regexp_matches(name.first, '[^\\x00-\\x7F]')
                           OR regexp_matches(name.last, '[^\\x00-\\x7F]')) AS non_ascii,
       CAST(max(greatest(length(name.first), length(name.last))) AS INTEGER) AS max_name_chars
FROM person_records GROUP BY nat
"""

RECORDS_BY_FETCH_DAY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS rows, count(DISTINCT object_key) AS objects,
       count(*) FILTER (WHERE ingested_at >= fetched_at + INTERVAL 24 HOUR) AS late_rows
FROM person_records GROUP BY 1
"""

USERS_LOGINS_CONSISTENCY_SQL = """
WITH u AS (SELECT login.username AS username, count(*) AS n FROM person_records GROUP BY 1),
     l AS (SELECT login.username AS username, count(*) AS n FROM person_records GROUP BY 1)
SELECT coalesce(u.username, l.username) AS username, coalesce(u.n, 0) AS user_rows,
       coalesce(l.n, 0) AS login_rows, coalesce(u.n, 0) = coalesce(l.n, 0) AS consistent
FROM u FULL OUTER JOIN l ON u.username IS NOT DISTINCT FROM l.username
"""

FETCH_FAILURE_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
       CASE WHEN http_status IS NULL THEN 'no_connection'
            WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN http_status BETWEEN 200 AND 299 AND object_key IS NULL THEN 'not_landed'
            WHEN http_status BETWEEN 200 AND 299 THEN 'landed' ELSE 'other' END AS outcome,
       count(*) AS requests, avg(elapsed_ms) AS avg_elapsed_ms
FROM api_fetches GROUP BY 1, 2
"""

RETRY_OUTCOMES_SQL = """
SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE attempt = 1) AS first_tries,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
                              OR object_key IS NULL) AS failed,
       count(object_key) AS landed, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at
FROM api_fetches GROUP BY run_id
"""

RUN_DELIVERY_SQL = """
WITH owed AS (SELECT run_id, greatest(1, count(*) FILTER (WHERE attempt = 1)) AS owed FROM api_fetches GROUP BY 1),
first AS (SELECT object_key, pos, min(ingested_at) AS arrived FROM person_records GROUP BY 1, 2),
landed AS (SELECT DISTINCT run_id, object_key FROM api_fetches WHERE object_key IS NOT NULL),
objects AS (
  SELECT run_id, object_key, count(f.object_key) AS people, max(arrived) AS ready_at,
         count(f.object_key) > 0 OR object_key IN (SELECT object_key FROM load_attempts WHERE state = 'succeeded') AS loaded
  FROM landed LEFT JOIN first f USING (object_key) GROUP BY 1, 2),
runs AS (
  SELECT run_id, any_value(owed) AS owed, count(object_key) AS landed, count(*) FILTER (WHERE loaded) AS loaded,
         coalesce(sum(people), 0)::BIGINT AS people, max(ready_at) AS ready_at
  FROM owed LEFT JOIN objects USING (run_id) GROUP BY 1)
SELECT run_id, owed, landed, loaded, people,
       CASE WHEN landed < owed THEN 'extract' WHEN loaded < landed THEN 'load' END AS lost_at,
       CASE WHEN landed >= owed AND loaded >= landed THEN ready_at END AS ready_at
FROM runs
"""

LANDING_LAG_SQL = """
WITH j AS (
  SELECT e.object_key, e.request_id, e.landed_at, f.requested_at,
         row_number() OVER (PARTITION BY e.object_key
           ORDER BY (f.object_key IS NOT DISTINCT FROM e.object_key) DESC, f.requested_at DESC) AS rn
  FROM raw_envelopes e JOIN api_fetches f ON e.request_id = f.request_id)
SELECT object_key, request_id,
       (epoch_us(landed_at) - epoch_us(requested_at)) / 1e6 AS lag_seconds,
       (epoch_us(landed_at) - epoch_us(requested_at)) / 1e6 > 86400 AS late
FROM j WHERE rn = 1
"""

FETCH_LAND_RECONCILIATION_SQL = """
WITH l AS (SELECT object_key, max(requested_at) AS requested_at FROM api_fetches
           WHERE object_key IS NOT NULL GROUP BY 1),
     z AS (SELECT object_key, landed_at FROM raw_envelopes)
SELECT coalesce(l.object_key, z.object_key) AS object_key,
       CASE WHEN l.object_key IS NOT NULL AND z.object_key IS NOT NULL THEN 'both'
            WHEN l.object_key IS NOT NULL THEN 'log_only' ELSE 'zone_only' END AS state,
       l.requested_at, z.landed_at
FROM l FULL OUTER JOIN z ON l.object_key = z.object_key
"""

DUPLICATE_ENVELOPES_SQL = """
SELECT min(object_key) AS first_key, count(*) AS copies, max(landed_at) AS last_landed_at
FROM raw_envelopes GROUP BY body HAVING count(*) >= 2
"""

LOAD_STATE_BY_OBJECT_SQL = """
WITH a AS (
  SELECT object_key, count(*) AS attempts, bool_or(state = 'succeeded') AS succeeded,
         arg_max(state, (started_at, attempt_id)) AS latest_state,
         arg_max(error, (started_at, attempt_id)) FILTER (WHERE error IS NOT NULL) AS last_error
  FROM load_attempts GROUP BY 1)
SELECT e.object_key, coalesce(a.attempts, 0) AS attempts,
       CASE WHEN a.succeeded THEN 'loaded' WHEN a.latest_state = 'running' THEN 'stuck'
            WHEN a.attempts > 0 THEN 'failed' ELSE 'pending' END AS state,
       a.last_error
FROM raw_envelopes e LEFT JOIN a ON e.object_key = a.object_key
"""

ORPHAN_LOAD_ATTEMPTS_SQL = """
SELECT a.attempt_id, a.object_key, e.object_key IS NULL AS missing_object,
       a.finished_at IS NULL AS unfinished
FROM load_attempts a LEFT JOIN raw_envelopes e ON a.object_key = e.object_key
WHERE e.object_key IS NULL OR a.finished_at IS NULL
"""

NULL_RATE_BY_FIELD_SQL_TEMPLATE = """
SELECT '{name}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {path} IS NULL) AS nulls,
       count(*) FILTER (WHERE {path} IS NULL) / count(*) AS null_share
FROM person_records
"""


def null_rate_by_field_sql() -> str:
    """DuckDB SQL for the NULL profile of all 34 flat columns."""
    from landfall.contract import FLAT_COLUMNS

    parts = []
    for path, name in FLAT_COLUMNS:
        quoted = ".".join(f'"{p}"' for p in path.split("."))
        parts.append(NULL_RATE_BY_FIELD_SQL_TEMPLATE.format(name=name, path=quoted))
    return " UNION ALL ".join(parts)


# Exact figures the approximate reports are held against (allowed error applies).
EXACT_PEOPLE_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS records, count(DISTINCT login.uuid) AS approx_persons
FROM person_records GROUP BY 1
"""

EXACT_USERNAMES_BY_NAT_SQL = """
SELECT nat, count(*) AS records, count(DISTINCT login.username) AS approx_usernames
FROM person_records GROUP BY 1
"""

EXACT_CITY_COUNTS_SQL = """
SELECT location.city AS city, count(*) AS est_records
FROM person_records WHERE location.city IS NOT NULL GROUP BY 1
"""
