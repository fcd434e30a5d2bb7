"""Predict the probability that an award will have a deobligation, as of its first funding date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, min_by, struct, when

from fundtrail.functions.money import is_deobligation, is_obligation
from fundtrail.functions.ordering import file_order
from fundtrail.models.shares import ShareModel, size_class
from fundtrail.operators.status import aggregate_funded_awards
from fundtrail.schema import (
    AMOUNT,
    AWARD_ID,
    AWARD_TYPE,
    COHORT,
    END_DATE,
    PROGRAM,
    START_DATE,
)
from fundtrail.workspace import materialize


def score_deobligation_risk(ledger: DataFrame, last_training_cohort: int) -> DataFrame:
    """Train on cohorts up to and including `last_training_cohort`, then score the awards in later cohorts.

    Features come only from each award's first positive transaction, to prevent leakage from later events.
    """
    features = {
        PROGRAM: col(PROGRAM),
        AWARD_TYPE: col(AWARD_TYPE),
        "size_class": size_class(AMOUNT),
        "term_years": F.round(datediff(END_DATE, START_DATE) / 365),
    }
    first_funding = min_by(
        struct(PROGRAM, AWARD_TYPE, AMOUNT, START_DATE, END_DATE),
        when(is_obligation(), file_order()),
    )
    awards_df = materialize(
        aggregate_funded_awards(
            ledger.filter(col(AMOUNT) != 0),
            (count_if(is_deobligation()) > 0).alias("had_deobligation"),
            first_funding.alias("first_funding"),
        )
        .select(AWARD_ID, COHORT, "had_deobligation", "first_funding.*")
        .select(
            AWARD_ID,
            COHORT,
            "had_deobligation",
            *(expr.alias(name) for name, expr in features.items())
        )
    )
    is_training = col(COHORT) <= last_training_cohort
    model = ShareModel.fit(
        awards_df.filter(is_training),
        list(features),
        col("had_deobligation").cast("double"),
    )
    return (
        awards_df.filter(~is_training)
        .withColumn("risk", model.prediction())
        .drop(*features)
    )
