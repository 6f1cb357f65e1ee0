"""Every job that has a reference SQL statement returns exactly what it states.

The statements are run with DuckDB over the same Parquet tables; they share
no code with the Spark jobs. Both the regular folder and the folder of odd
rows (nulls, repeats, repeated keys) are checked.
"""

import pytest

from kgmill.plans import jobs
from kgmill.reference_sql import all_reference_sql
from tests.compare import assert_same

SQL = all_reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_folder, name):
    df = getattr(jobs, name)(spark, odd_folder)
    assert_same(df, odd_folder, SQL[name])
