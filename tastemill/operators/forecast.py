"""Predict a title's mean rating from its catalog metadata."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    transform,
)

from tastemill.functions.text import split_tags
from tastemill.operators.leaderboards import TAG_COLUMNS

# A title with this many ratings has a sample weight of 0.5; more ratings move it towards 1.
_HALF_WEIGHT_RATINGS = 3

# L2 penalty as a pseudo-count: a tag's coefficient shrinks as if this many extra titles had shown
# no effect.
_RIDGE_TITLES = 8


def forecast_means(training: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` to ``titles`` using ridge regression on their tags and type.

    ``training`` contains catalog rows with ``num_ratings`` and ``avg_rating``.
    Tags not seen in training are ignored.
    """
    weight = col("num_ratings") / (col("num_ratings") + _HALF_WEIGHT_RATINGS)
    examples = training.select(_title_features(), "avg_rating", weight.alias("weight"))
    total_weight, min_rating, max_rating = examples.agg(
        F.sum("weight"), F.min("avg_rating"), F.max("avg_rating")
    ).first()
    if min_rating == max_rating:
        return titles.withColumn("predicted_rating", lit(min_rating or 0.0))

    regression = LinearRegression(
        labelCol="avg_rating",
        weightCol="weight",
        predictionCol="predicted_rating",
        regParam=_RIDGE_TITLES / total_weight,
        standardization=False,
    )
    encoder = CountVectorizer(inputCol="traits", outputCol="features", binary=True)
    model = Pipeline(stages=[encoder, regression]).fit(examples)
    predictions = model.transform(titles.select("*", _title_features()))
    return predictions.select(*titles.columns, "predicted_rating")


def _title_features() -> Column:
    """Combine a title's type, genres and studios into an array of tokens like ``genre:Drama``."""

    def add_prefix(kind: str, values: Column) -> Column:
        tokens = transform(values, lambda value: concat_ws(":", lit(kind), value))
        return coalesce(tokens, array())

    tags = (
        add_prefix(kind, split_tags(col(column)))
        for kind, column in TAG_COLUMNS.items()
    )
    return concat(add_prefix("type", array("type")), *tags).alias("traits")
