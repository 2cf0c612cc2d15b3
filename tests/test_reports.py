"""Report jobs against their DuckDB reference SQL on every test-data folder."""

from __future__ import annotations

import pytest

from landfall.plans import records, reports
from tests.conftest import assert_same_rows

CASES = [
    (reports.daily_run_delivery, reports.RUN_DELIVERY_SQL),
    (records.flatten_people, records.FLAT_PEOPLE_SQL),
    (records.project_users, records.USERS_ROWS_SQL),
    (records.project_addresses, records.ADDRESSES_ROWS_SQL),
    (records.project_logins, records.LOGINS_ROWS_SQL),
    (records.project_contacts, records.CONTACTS_ROWS_SQL),
    (records.stringify_fields, records.STRINGIFIED_FIELDS_SQL),
    (reports.people_by_nationality, reports.PEOPLE_BY_NATIONALITY_SQL),
    (reports.gender_by_country, reports.GENDER_BY_COUNTRY_SQL),
    (reports.age_distribution, reports.AGE_BANDS_SQL),
    (reports.registration_cohorts, reports.REGISTRATION_COHORTS_SQL),
    (reports.email_domain_counts, reports.EMAIL_DOMAIN_COUNTS_SQL),
    (reports.location_rollup, reports.LOCATION_ROLLUP_SQL),
    (reports.duplicate_record_rows, reports.DUPLICATE_RECORD_ROWS_SQL),
    (reports.replayed_objects, reports.REPLAYED_OBJECTS_SQL),
    (reports.dob_age_mismatch, reports.DOB_AGE_MISMATCH_SQL),
    (reports.email_variants, reports.EMAIL_VARIANTS_SQL),
    (reports.duplicate_usernames, reports.DUPLICATE_USERNAMES_SQL),
    (reports.top_first_names_by_nat, reports.TOP_FIRST_NAMES_SQL),
    (reports.timezone_population, reports.TIMEZONE_POPULATION_SQL),
    (reports.people_density_grid, reports.DENSITY_GRID_SQL),
    (reports.non_ascii_names_by_nat, reports.NON_ASCII_NAMES_SQL),
    (reports.records_by_fetch_day, reports.RECORDS_BY_FETCH_DAY_SQL),
    (reports.users_logins_consistency, reports.USERS_LOGINS_CONSISTENCY_SQL),
    (reports.fetch_failure_summary, reports.FETCH_FAILURE_SUMMARY_SQL),
    (reports.retry_outcomes, reports.RETRY_OUTCOMES_SQL),
    (reports.landing_lag, reports.LANDING_LAG_SQL),
    (reports.fetch_land_reconciliation, reports.FETCH_LAND_RECONCILIATION_SQL),
    (reports.duplicate_envelopes, reports.DUPLICATE_ENVELOPES_SQL),
    (reports.load_state_by_object, reports.LOAD_STATE_BY_OBJECT_SQL),
    (reports.orphan_load_attempts, reports.ORPHAN_LOAD_ATTEMPTS_SQL),
    (reports.null_rate_by_field, reports.null_rate_by_field_sql()),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
