"""Tests that each query with a SQL equivalent matches it on a mix of sample and adversarial cases."""

import pytest

from gridframe.queries.catalog import QUERIES
from gridframe.queries.statements import has_statement, get_statement
from tests.comparison import assert_same_rows, run_sql
from tests.running import run_selected


@pytest.fixture(scope="module")
def answers(request, spark, mixed_dir):
    return run_selected(request, lambda name: QUERIES[name](spark, mixed_dir).toArrow())


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_reference_sql(answers, mixed_dir, name):
    expected = run_sql(mixed_dir, get_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(answers[name].result(), expected)
