"""Every job with reference SQL returns the same rows as that SQL, on the
regular tables and on the small copy with nulls, repeats and odd values."""

import pytest

from tests.compare import assert_same_rows, duck
from wayfarer.plans import jobs

ORACLES = jobs.oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck(sf001, ORACLES[name]))


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd, ORACLES[name]))
