"""Logistic regression over an array column ``features``, fitted by Spark ML and returned as a column expression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.vectors import dot


def fit_probability_expression(examples: DataFrame) -> Column:
    """Fit a model and return an expression for P(``label`` = 1), or the smoothed positive rate if a class is absent."""
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    training_data = examples.select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(training_data)
    return 1 / (
        1
        + F.exp(
            -dot("features", F.lit(model.coefficients.toArray().tolist()))
            - model.intercept
        )
    )
