"""Predict an app's store review count from pre-launch features."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    CountVectorizer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    size,
)

from playatlas.functions.dates import utc_day
from playatlas.functions.tags import distinct_tags

# L2 regularization strength, relative to the loss summed over all apps. Shrinks the coefficients of rare tags.
RIDGE_PENALTY = 20


def _numeric_features(as_of: date) -> dict[str, Column]:
    years_on_sale = (
        greatest(datediff(lit(as_of), utc_day("release_date")), lit(0)) / 365
    )
    return {
        "log_price": log1p(greatest("price", lit(0))),
        "is_free": col("price").eqNullSafe(0),
        "is_unpriced": col("price").isNull(),
        "log_age": log1p(years_on_sale),
        "log_tags": log1p(size(distinct_tags(col("tagids")))),
    }


def predict_demand(
    train_df: DataFrame, apps: DataFrame, label: str, as_of: date
) -> DataFrame:
    """Add ``predicted`` to ``apps`` using ridge regression of ``label`` on price, age and tags.

    Each tag in the training set is a separate feature. Predicts 0 if the training set is empty.
    """
    n_train, label_mean = train_df.agg(count("*"), avg(label)).first()
    if not n_train:
        return apps.withColumn("predicted", lit(0.0))
    numeric_features = _numeric_features(as_of)
    feature_exprs = {
        **numeric_features,
        "tags": distinct_tags(col("tagids")).cast("array<string>"),
    }
    n_tags = train_df.select(explode(feature_exprs["tags"])).distinct().count()
    stages = [
        CountVectorizer(
            inputCol="tags", outputCol="tag_flags", vocabSize=max(n_tags, 1)
        ),
        VectorAssembler(inputCols=[*numeric_features, "tag_flags"], outputCol="traits"),
        # Drop constant features, which would make the normal equations singular.
        VarianceThresholdSelector(featuresCol="traits", outputCol="features"),
    ]
    encoder = Pipeline(stages=stages).fit(train_df.withColumns(feature_exprs))
    if not encoder.stages[-1].selectedFeatures:
        return apps.withColumn("predicted", lit(label_mean))
    encoded_train, encoded_apps = (
        encoder.transform(df.withColumns(feature_exprs)) for df in (train_df, apps)
    )
    model = LinearRegression(
        labelCol=label, regParam=RIDGE_PENALTY / n_train, standardization=False
    ).fit(encoded_train)
    return model.transform(encoded_apps).select(
        *apps.columns, col("prediction").alias("predicted")
    )
