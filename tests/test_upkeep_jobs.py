"""Upkeep jobs against their reference SQL, on clean and on odd tables."""

import os

import pytest

from oracle import compare, duck
from tidemark.plans import upkeep
from tidemark.plans.upkeep_sql import ORACLE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    ok, message = compare(getattr(upkeep, f"{name}_job")(spark, path), duck(path), ORACLE_SQL[name])
    assert ok, message
