"""Every query with a DuckDB statement returns the statement's rows."""

import pytest

from tests.oracle import assert_same_rows
from tests.registry import CASES, OPEN_ON_TIES


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, query, sql, key):
    assert_same_rows(query(spark, sf001), sf001, sql, key=key)


ODD_CASES = [c for c in CASES if c[0] not in OPEN_ON_TIES]


@pytest.mark.parametrize("name,query,sql,key", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, query, sql, key):
    assert_same_rows(query(spark, odd), odd, sql, key=key)
