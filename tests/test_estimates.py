"""Test sketch-based estimates and sampling against exact results."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from cratebook.operators import estimates
from cratebook.plans import estimates as queries
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views
from tests.comparison import assert_same_rows, query_rows, rows
from tests.records import order, make_orders_df


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, exact_columns):
    """Assert that the first `exact_columns` columns match and the rest are within tolerance.

    In each remaining column, all values must be within 15% and at least 95% of them within 5%.
    An absolute error of up to 2 is always allowed.
    """
    estimated, exact = sorted(estimated), sorted(exact)
    assert [row[:exact_columns] for row in estimated] == [
        row[:exact_columns] for row in exact
    ]
    for i in range(exact_columns, len(exact[0])):
        errors = [
            (abs(actual[i] - expected[i]), expected[i])
            for actual, expected in zip(estimated, exact)
        ]
        assert all(error <= max(2, 0.15 * exact_count) for error, exact_count in errors)
        assert sum(
            error <= max(2, 0.05 * exact_count) for error, exact_count in errors
        ) >= 0.95 * len(errors)


def test_companies_per_owner(spark, data_dir):
    sql = """SELECT salesowner, count(*), count(DISTINCT company_id), count(DISTINCT order_id)
             FROM listings GROUP BY ALL"""
    estimated = rows(queries.approx_companies_per_owner(spark, data_dir))
    assert_close_counts(
        estimated, query_rows(data_dir, with_views(sql)), exact_columns=2
    )


def test_distinct_counts_exclude_nulls_but_include_empty_strings(spark):
    orders_df = make_orders_df(spark, order(None, company_id=""))
    assert rows(estimates.estimate_companies_per_owner(orders_df)) == [("Ada", 1, 1, 0)]


def test_rolling_active_companies(spark, data_dir):
    sql = """
        SELECT crate_type, strftime(order_date + to_months(later), '%Y-%m'), count(*),
               count(DISTINCT company_id)
        FROM (SELECT *, unnest(range(12)) AS later FROM typed_orders
              WHERE known_type AND company_id IS NOT NULL AND order_date IS NOT NULL)
        GROUP BY ALL HAVING min(later) = 0"""
    estimated = rows(queries.approx_rolling_active_companies(spark, data_dir))
    assert_close_counts(
        estimated, query_rows(data_dir, with_views(sql)), exact_columns=3
    )


def test_invoice_quantiles(spark, data_dir):
    sql = """SELECT crate_type, list(net) FROM typed_invoices JOIN typed_orders USING (order_id)
             WHERE net IS NOT NULL GROUP BY ALL"""
    values_by_type = {
        name: sorted(map(float, values))
        for name, values in query_rows(data_dir, with_views(sql))
    }
    result = rows(
        queries.approx_invoice_quantiles(spark, data_dir).orderBy("percent_point")
    )
    assert len(result) == 5 * len(values_by_type)
    for crate_type, percentile, count, net in result:
        exact = values_by_type[crate_type]
        min_rank = bisect.bisect_left(exact, net) + 1
        max_rank = bisect.bisect_right(exact, net)
        tolerance = 0.003 * count + 1
        assert count == len(exact) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
    for crate_type in values_by_type:
        quantiles = [row[3] for row in result if row[0] == crate_type]
        assert quantiles == sorted(quantiles)


def assert_frequent_companies(result, exact_counts):
    total = sum(exact_counts.values())
    assert {row[0] for row in result} >= {
        company for company in exact_counts if exact_counts[company] >= 0.002 * total
    }
    for company, estimate, reported_total in result:
        assert exact_counts[company] >= 0.001 * total and reported_total == total
        assert abs(estimate - exact_counts[company]) <= 0.0005 * total


def test_frequent_companies(spark, data_dir):
    sql = "SELECT company_id, count(*) FROM crate_orders WHERE company_id IS NOT NULL GROUP BY ALL"
    result = rows(queries.approx_frequent_companies(spark, data_dir))
    assert_frequent_companies(result, dict(query_rows(data_dir, sql)))


def test_frequent_companies_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 300_000
    company_id = when(col("id") % 500 < 3, col("id") % 500).otherwise(col("id"))
    orders_df = spark.range(0, num_rows, 1, 5).select(
        company_id.cast("string").alias("company_id")
    )
    exact_counts = Counter(str(i % 500 if i % 500 < 3 else i) for i in range(num_rows))
    assert_frequent_companies(
        rows(estimates.find_frequent_companies(orders_df)), exact_counts
    )


def test_audit_sample_matches_stratum_rates_and_is_deterministic(spark, data_dir):
    sql = """
        SELECT invoice_id, max(gross_cents) AS gross,
               CASE WHEN gross IS NULL THEN 'unreadable' WHEN gross >= 1000000 THEN 'large'
                    ELSE 'regular' END
        FROM typed_invoices WHERE invoice_id IS NOT NULL GROUP BY invoice_id"""
    population = query_rows(data_dir, with_views(sql))
    sample = rows(queries.invoice_audit_sample(spark, data_dir))
    assert {row[:3] for row in sample} <= set(population)
    stratum_sizes = Counter(row[2] for row in population)
    sample_sizes = Counter(row[2:] for row in sample)
    assert sample_sizes["unreadable", 1.0] == stratum_sizes["unreadable"]
    for stratum, rate in [("large", 0.2), ("regular", 0.02)]:
        expected = stratum_sizes[stratum] * rate
        assert (
            abs(sample_sizes[stratum, rate] - expected) <= 4 * math.sqrt(expected) + 1
        )

    invoices_df = inputs.invoices(spark, data_dir)
    duplicated_df = invoices_df.union(invoices_df).repartition(3)
    assert_same_rows(estimates.sample_invoices_for_audit(duplicated_df), sample)
