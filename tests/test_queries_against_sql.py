"""Compare each query's schema and rows with its reference SQL, where one exists."""

from __future__ import annotations

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import DATA_KINDS, assert_same_rows, run_sql
from wardlight.catalog import all_queries
from wardlight.queries.sql import has_sql

CASES = [(name, kind) for name in all_queries() if has_sql(name) for kind in DATA_KINDS]
CASES += [
    (name, "untidy")
    for name in (
        "validators_ingest",
        "security_score_run",
        "validator_performance_scorecard",
    )
]


@pytest.mark.parametrize(("name", "kind"), CASES)
def test_query_matches_reference_sql(request, results, name, kind):
    expected = run_sql(name, request.getfixturevalue(f"{kind}_dir"))
    result = results[name, kind].result()
    schemas = [
        from_arrow_schema(table.schema).simpleString() for table in (result, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_same_rows(result.to_pylist(), expected.to_pylist())
