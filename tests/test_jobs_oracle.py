"""Each named job against its reference SQL, run by DuckDB over the same raw tables."""

import os

import pytest

from oracle import compare, duck
from tidemark.plans import jobs
from tidemark.plans.reference_sql import ORACLE_SQL

# Jobs whose results also depend on dirty rows (NULLs, repeats, bad codes) are run on the odd tables too.
ODD_TOO = {"check_unique", "check_referential", "duplicate_key_groups", "clean_inspection", "clean_lease",
           "quality_report", "full_batch_run", "incremental_work_order", "audit_summary", "failed_check_frequency",
           "stream_inspection_loads", "latest_load_per_table", "rent_roll", "vendor_scorecard"}


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


def _con(connections, folder):
    if folder not in connections:
        connections[folder] = duck(folder)
    return connections[folder]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, connections, name):
    folder = os.path.join(data_root, "sf0.001")
    job = getattr(jobs, f"{name}_job")
    ok, message = compare(job(spark, folder), _con(connections, folder), ORACLE_SQL[name])
    assert ok, message


@pytest.mark.parametrize("name", sorted(ODD_TOO))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, connections, name):
    folder = os.path.join(data_root, "odd")
    job = getattr(jobs, f"{name}_job")
    ok, message = compare(job(spark, folder), _con(connections, folder), ORACLE_SQL[name])
    assert ok, message
