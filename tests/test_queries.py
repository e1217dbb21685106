"""Tests that every query with an exact expected result matches its reference SQL."""

import pytest

from cowatch.queries.registry import all_queries
from tests.datasets import write_dataset
from tests.support import assert_matches_sql, plans_run, get_reference_sql

pytestmark = pytest.mark.slow

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, odd_data, name):
    with plans_run(spark) as plans:
        assert_matches_sql(
            QUERIES[name](spark, odd_data), get_reference_sql(QUERIES[name]), odd_data
        )
    assert plans
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not any(forbidden_operator in plan for plan in plans), forbidden_operator


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "answer_list_requests",
        "diversified_recommendations",
        "movie_communities",
        "dense_rating_core",
        "slope_one_predictions",
    ],
)
def test_query_matches_reference_sql_without_broadcasts(spark, odd_data, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), get_reference_sql(QUERIES[name]), odd_data
    )


@pytest.mark.parametrize(
    "name",
    [
        "recommend_from_raw_blocks",
        "evaluate_leave_last_out",
        "backtest_matrix_age",
        "check_text_inputs",
        "recommend_from_saved_model",
        "approx_similar_users",
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    query = QUERIES[name]
    data_dir = write_dataset(tmp_path)
    if get_reference_sql(query):
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
    else:
        assert query(spark, data_dir).isEmpty()
