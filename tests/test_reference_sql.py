"""Each job with a reference SQL statement returns exactly the rows DuckDB computes for it."""

from __future__ import annotations

import pytest

from clinicflow.plans import jobs, reference
from tests.conftest import duck_over, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", reference.names())
def test_job_matches_reference_sql(spark, sf_small, name):
    con = duck_over(sf_small)
    expected = rows_of_duck(con, reference.sql(name))
    got = rows_of_spark(getattr(jobs, name)(spark, sf_small))
    assert len(got) == len(expected)
    assert got == expected
