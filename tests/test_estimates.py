"""Check that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from fundtrail.plans.catalog import render_sql
from fundtrail.plans.cohorts import approx_unspent_percentiles
from fundtrail.plans.spending import approx_unique_awards
from tests.compare import connect_duckdb


@pytest.fixture(params=["large", "awkward"])
def tables(request, data_root, awkward_folder):
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_folder


def test_approx_distinct_counts_within_error_bound(spark, tables):
    exact = {
        row[:2]: row
        for row in connect_duckdb(tables)
        .sql(render_sql("_exact_distinct_counts"))
        .fetchall()
    }
    estimated = {row[:2]: row for row in approx_unique_awards(spark, tables).collect()}
    assert {row[:3] for row in estimated.values()} == {
        row[:3] for row in exact.values()
    }
    for key, row in exact.items():
        assert estimated[key][3:] == pytest.approx(row[3:], rel=0.04)


def test_approx_percentiles_within_error_bound(spark, tables):
    awards = (
        connect_duckdb(tables)
        .sql(render_sql("_funded_awards"))
        .select("cohort, net, net - last_outlay")
        .fetchall()
    )
    estimates = approx_unspent_percentiles(spark, tables).collect()
    assert len(estimates) == 5 * len({award[0] for award in awards})
    for cohort, percentile, award_count, *measures in estimates:
        for column_index, estimate in enumerate(measures, 1):
            values = sorted(
                float(award[column_index]) for award in awards if award[0] == cohort
            )
            assert award_count == len(values) and estimate in values
            assert 100 * bisect_left(values, estimate) <= (percentile + 1) * award_count
            assert (
                100 * bisect_right(values, estimate) >= (percentile - 1) * award_count
            )
