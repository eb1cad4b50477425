"""Test each named query against its reference SQL."""

import re

import pytest

from cratebook.plans.catalog import get_reference_sql, get_named_queries
from tests.comparison import assert_matches_sql, get_physical_plan, query_rows
from tests.settings import CLUSTER_LIKE_CONF, configured

QUERIES = get_named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def check_named_query(spark, name, data_dir):
    query = QUERIES[name]
    original_conf = spark.conf.getAll
    result = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, data_dir, get_reference_sql(query))
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", WITH_SQL)
def test_sample_data(spark, sample_dir, name):
    check_named_query(spark, name, sample_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_edge_case_data(spark, awkward_dir, name):
    assert query_rows(
        awkward_dir, get_reference_sql(QUERIES[name])
    ), "the data must exercise the query"
    check_named_query(spark, name, awkward_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_skewed_data_with_cluster_like_conf(spark, skewed_dir, name):
    with configured(spark, CLUSTER_LIKE_CONF):
        check_named_query(spark, name, skewed_dir)


@pytest.mark.parametrize(
    ("name", "spread_by"),
    [
        ("sales_commissions", "_salt"),
        ("revenue_rollup", "_salt"),
        ("commission_lines", "_right_salt"),
        ("invoice_outliers", "_slice"),
        ("invoice_owners_as_of", "_slice"),
    ],
)
def test_skewed_data_triggers_hot_key_handling(spark, skewed_dir, name, spread_by):
    with configured(spark, CLUSTER_LIKE_CONF):
        assert spread_by in get_physical_plan(QUERIES[name](spark, skewed_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        check_named_query(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
