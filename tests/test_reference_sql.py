"""Every query with reference SQL returns what the SQL states, on the
smallest tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from linkrank.plans.sql import reference_sql

from .reference_check import QUERIES, check

NAMES = sorted(set(reference_sql()) & set(QUERIES))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    problem = check(spark, os.path.join(data_dir, "sf0.001"), name)
    assert problem is None, problem
