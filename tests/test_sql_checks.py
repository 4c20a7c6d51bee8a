"""Every query with a set-algebra restatement gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from phenoforge.operators import sql_check, sql_check_names
from phenoforge.plans import jobs, studies
from tests.compare import assert_same, duck

JOB_FOR = {name: getattr(module, name) for module in (jobs, studies) for name in sql_check_names() if hasattr(module, name)}
JOB_FOR["evaluate_phenotypes"] = jobs.evaluate_phenotypes_status


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_check_names())
def test_matches_sql_check(spark, data_dir, folder, name):
    location = os.path.join(data_dir, folder)
    con = duck(location)
    assert_same(JOB_FOR[name](spark, location), con, sql_check(name))
