"""Every job that has a plain-SQL statement of its result matches it, on clean and odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import registry
from tessera.plans.common import reference_sql, reference_sql_names
from tests.conftest import assert_same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(registry.JOBS[name](spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(registry.JOBS[name](spark, odd), reference_sql(name), odd)
