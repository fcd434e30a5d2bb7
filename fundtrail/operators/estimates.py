"""Approximate aggregates from fixed-size sketches, for dashboards that trade a little accuracy for speed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from fundtrail.schema import AWARD_ID, COHORT, RECIPIENT, STATE, YEAR

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.1%.
SKETCH_SIZE_BITS = 13

PERCENTILES = (25, 50, 75, 90, 99)

# The rank error of an approximate percentile is at most the cohort's award count divided by this value.
PERCENTILE_ACCURACY = 2_000


def _hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_SIZE_BITS)


def estimate_distinct_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct awards and recipients per state and year. Total rows have a null state, year or both.

    Only sketches are shuffled, and totals are computed by merging them without rescanning the ledger.
    """
    sketches = (
        ledger.filter(isnotnull(STATE))
        .groupBy(STATE, YEAR)
        .agg(
            count("*").alias("row_count"),
            _hll_sketch(AWARD_ID).alias("awards"),
            _hll_sketch(RECIPIENT).alias("recipients"),
        )
    )
    estimates = sketches.cube(STATE, YEAR).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("awards")).alias("unique_awards"),
        hll_sketch_estimate(hll_union_agg("recipients")).alias("unique_recipients"),
    )
    # cube() returns no grand total row for empty input, so add one with zero counts.
    default_total = ledger.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", "NULL", "0L", "0L", "0L"
    )
    return (
        estimates.union(default_total)
        .groupBy(STATE, YEAR)
        .agg(*(F.max(name).alias(name) for name in estimates.columns[2:]))
    )


def estimate_cohort_percentiles(
    awards: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate net obligation and unspent balance percentiles for each cohort in `status.aggregate_funded_awards`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    measures = ("net_obligations", "unspent")
    cohorts = awards.groupBy(COHORT).agg(
        count("*").alias("award_count"),
        lit(list(percentiles)).alias("percentile"),
        *(
            percentile_approx(name, quantiles, PERCENTILE_ACCURACY).alias(name)
            for name in measures
        ),
    )
    percentile_rows = cohorts.select(
        COHORT, "award_count", inline(arrays_zip("percentile", *measures))
    )
    return percentile_rows.select(COHORT, "percentile", "award_count", *measures)
