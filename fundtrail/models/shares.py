"""Logistic regression for predicting a proportion or probability from categorical features."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    exp,
    explode,
    floor,
    from_json,
    lit,
    log2,
    pmod,
)

from fundtrail.functions import ColumnOrName
from fundtrail.workspace import materialize

# Number of buckets for feature hashing, which bounds the model size regardless of cardinality.
N_HASH_FEATURES = 2**14
MAX_ITERATIONS = 30

# Ridge (L2) penalty, expressed as a number of examples: categories much rarer than this have little effect.
PRIOR_EXAMPLES = 5.0


def size_class(amount: ColumnOrName) -> Column:
    """Bucket a positive amount on a log2 scale."""
    return floor(log2(amount))


def _hash_features(features: Sequence[str]) -> list[Column]:
    """Return the hash bucket of each feature value. Null is treated as its own category."""
    return [pmod(F.hash(lit(name), name), lit(N_HASH_FEATURES)) for name in features]


@dataclass(frozen=True)
class ShareModel:
    """A logistic model with an intercept and one coefficient per hash bucket. Buckets unseen in training add 0."""

    features: tuple[str, ...]
    intercept: float
    effects: dict[int, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], target: ColumnOrName
    ) -> "ShareModel":
        """Fit the model to a `target` between 0 and 1. With no examples, the model predicts 0.

        Examples with identical features are aggregated into one weighted success and one weighted failure. The fit is
        the same, but the cost per iteration scales with the number of feature combinations rather than awards.
        """
        grouped_df = materialize(
            examples.groupBy(*features)
            .agg(F.sum(target).alias("successes"), count("*").alias("examples"))
            .select(
                array(*_hash_features(features)).cast("array<string>").alias("slots"),
                "successes",
                "examples",
            )
        )
        counts = dict(
            grouped_df.select(explode("slots").alias("slot"), "examples")
            .groupBy("slot")
            .sum()
            .collect()
        )
        if not counts:
            return cls(tuple(features), float("-inf"), {})

        vocabulary = sorted(counts)
        example_count = sum(counts.values()) / len(features)
        train_df = grouped_df.selectExpr(
            "slots",
            "stack(2, 1D, successes, 0D, examples - successes) AS (label, weight)",
        )
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "slots", "features")
        model = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=PRIOR_EXAMPLES / example_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        ).fit(encoder.transform(train_df.filter("weight > 0")))
        return cls(
            tuple(features),
            model.intercept,
            dict(zip(map(int, vocabulary), model.coefficients.toArray())),
        )

    def prediction(self) -> Column:
        """Return a native column expression that predicts the share from a row's feature columns."""
        coefficients_json = json.dumps(
            [self.effects.get(bucket, 0) for bucket in range(N_HASH_FEATURES)]
        )
        coefficients = from_json(lit(coefficients_json), "array<double>")
        log_odds = sum(
            (coefficients[bucket] for bucket in _hash_features(self.features)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))
