"""Estimate each award's expected share paid to date in order to identify slow spenders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    datediff,
    dayofmonth,
    desc,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
)

from fundtrail.functions.money import is_deobligation
from fundtrail.models.shares import ShareModel, size_class
from fundtrail.operators.status import aggregate_by_award, first_funding_date
from fundtrail.scaling.bounded import top_n_per_group
from fundtrail.schema import AWARD_ID, AWARD_TYPE, COHORT, OUTLAY, PROGRAM
from fundtrail.workspace import materialize

# Awards first funded on these days of the month form the holdout set for model evaluation.
HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)

SLOW_SPENDERS_PER_COHORT = 25


def _clip(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def _award_code_hash(column: str) -> Column:
    """Pick one hashed code per award, as its rows rarely differ. Hashing avoids a sort-based aggregation."""
    return F.max(when(isnotnull(column), F.hash(column)))


def _build_features(as_of: datetime) -> dict[str, Column]:
    age_days = datediff(lit(as_of.date().isoformat()), "funded_on")
    term_days = datediff("end_date", "funded_on")
    return {
        "age_quarters": _clip(floor(age_days / 91), 0, 24),
        "term_years": _clip(F.round(term_days / 365), 0, 6),
        "tenths_of_term_elapsed": _clip(
            floor(try_divide(age_days * 10.0, term_days)), -1, 15
        ),
        "size_class": size_class("net_obligations"),
    }


def estimate_expected_pace(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return each award's actual `paid_share` and the `expected_share` for its age, term, size, program and type.

    Includes only awards with positive net obligations, a reported outlay and a funding date. `held_out` flags awards
    excluded from training.
    """
    categorical_features = {
        PROGRAM: _award_code_hash(PROGRAM),
        AWARD_TYPE: _award_code_hash(AWARD_TYPE),
        "was_reduced": bool_or(is_deobligation()),
    }
    totals_df = aggregate_by_award(
        ledger,
        first_funding_date().alias("funded_on"),
        count(OUTLAY).alias("readings"),
        *(expr.alias(name) for name, expr in categorical_features.items()),
    )
    bucketed_features = _build_features(as_of)
    awards_df = materialize(
        totals_df.filter(
            "net_obligations > 0 AND readings > 0 AND funded_on IS NOT NULL"
        ).select(
            AWARD_ID,
            COHORT,
            "net_obligations",
            "funded_on",
            dayofmonth("funded_on").isin(*HELD_OUT_DAYS).alias("held_out"),
            _clip(F.expr("double(outlays) / double(net_obligations)"), 0.0, 1.0).alias(
                "paid_share"
            ),
            *categorical_features,
            *(expr.alias(name) for name, expr in bucketed_features.items()),
        )
    )
    model = ShareModel.fit(
        awards_df.filter("NOT held_out"),
        [*categorical_features, *bucketed_features],
        "paid_share",
    )
    return awards_df.withColumn("expected_share", model.prediction()).drop(
        *model.features
    )


def find_slow_spenders(
    pace: DataFrame, size: int = SLOW_SPENDERS_PER_COHORT
) -> DataFrame:
    """Return the top `size` awards per cohort by dollar shortfall, given the output of `estimate_expected_pace`."""
    shortfall_df = pace.withColumn(
        "shortfall", F.expr("(expected_share - paid_share) * net_obligations")
    )
    top_df = top_n_per_group(
        shortfall_df.filter("shortfall > 0"),
        [COHORT],
        [desc("shortfall"), AWARD_ID],
        size,
    )
    return top_df.select(
        COHORT,
        "position",
        AWARD_ID,
        "net_obligations",
        "paid_share",
        "expected_share",
        "shortfall",
    )
