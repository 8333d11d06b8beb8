"""An interpretable logistic regression baseline trained on the same features as the random forest."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.model.preprocessing import TrainingSet
from fraudsieve.session import create_small_df

_SCHEMA = "feature string, coefficient double, objective double"


def fit_coefficients(training: TrainingSet, l2_penalty: float = 0.005) -> DataFrame:
    """Fit the model and return its coefficients and intercept, or no rows if the training set lacks either class.

    The minimized ``objective`` is the weighted mean log loss plus ``l2_penalty`` times the sum of
    squared coefficients, excluding the intercept.
    """
    spark = training.rows.sparkSession
    features = training.preprocessing.inputs
    if len(training.class_sizes) < 2:
        return create_small_df(spark, [], _SCHEMA)
    train_df = training.examples(features)
    # Spark ML halves the L2 penalty and by default applies it to standardized features.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=1000,
        tol=1e-7,
    )
    model = estimator.fit(train_df)

    neg_margin = (1 - 2 * F.col("label")) * vector_to_array("rawPrediction")[1]
    loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    mean_loss = (
        model.transform(train_df)
        .agg(F.sum(F.col("weight") * loss) / F.sum("weight"))
        .first()[0]
    )
    coefficients = model.coefficients.toArray()
    objective = mean_loss + l2_penalty * float(coefficients @ coefficients)
    named_coefficients = [*zip(features, coefficients), ("intercept", model.intercept)]
    return create_small_df(
        spark, [(name, value, objective) for name, value in named_coefficients], _SCHEMA
    )
