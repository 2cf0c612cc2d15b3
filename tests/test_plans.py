"""Physical plans: no shuffle or Python between scan and projection; pruned nested reads."""

from __future__ import annotations

import os

import pytest

from landfall.operators import decode
from landfall.plans import records, reports
from landfall.sources.tables import read_table
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


@pytest.mark.parametrize(
    "job",
    [records.project_users, records.project_addresses, records.project_logins, records.project_contacts,
     records.flatten_people, records.stringify_fields],
)
def test_projections_are_one_narrow_stage(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_decoding_runs_without_python_or_shuffle(spark, sf):
    env = read_table(spark, sf, "raw_envelopes")
    for df in (decode.validate_envelopes(env), decode.apply_schema(env), decode.explode_results(env)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_filters_never_decode_bodies(spark, sf):
    # Spark copies an expression into every place of a filter that uses it, so bodies would be read many times.
    env = read_table(spark, sf, "raw_envelopes")
    for df in (records.users_of_object(env), decode.valid_records(env), decode.apply_schema(env), decode.explode_results(env)):
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert not [line for line in lines if line.lstrip(" :+-").startswith("Filter") and "from_json" in line]


def test_reports_read_only_the_nested_fields_they_use(spark, sf):
    plan = _plan(reports.people_by_nationality(spark, sf))
    assert "ReadSchema: struct<login:struct<uuid:string>,nat:string>" in plan
    plan = _plan(reports.email_domain_counts(spark, sf))
    assert "ReadSchema: struct<email:string,login:struct<uuid:string>>" in plan


def test_distinct_counts_spread_hot_groups(spark, sf):
    # count(distinct) shuffles on (group, value) first, so one large group is split.
    plan = _plan(reports.people_by_nationality(spark, sf))
    assert "hashpartitioning(nat#" in plan and "_extract_uuid" in plan
