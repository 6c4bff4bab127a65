"""Run every registered query on three datasets and compare with reference SQL where available."""

import pytest

from ordermill.plain_sql import list_statement_files
from ordermill.registry import QUERIES
from tests.support.compare import assert_matches_sql
from tests.support.plans import assert_scalable


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql_and_has_scalable_plan(query_result, name, tables):
    result_df, data_dir = query_result(name=name, tables=tables)
    if name in list_statement_files():
        assert_matches_sql(result_df, name, data_dir)
    assert_scalable(result_df)
