"""Linear models fitted with MLlib and scored as native column expressions that support code generation."""

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_predictor(estimator: Estimator, examples: DataFrame) -> Column:
    """Fit ``label`` on the array column ``features``; return intercept plus weighted features."""
    model = estimator.fit(
        examples.select("label", array_to_vector(F.col("features")).alias("features"))
    )
    terms = [
        float(weight) * F.col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))
