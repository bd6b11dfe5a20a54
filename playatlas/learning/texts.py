"""Text classification that predicts whether a review recommends its app."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from playatlas.functions.text import terms
from playatlas.sources.scratch import materialize

TERM_BUCKETS = 1 << 17

# L2 penalty on the term weights, relative to the loss summed over all reviews.
REGULARIZATION_PENALTY = 4.0


def _with_term_features(reviews: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True
    )
    return hashing_tf.transform(reviews.withColumn("terms", terms(col("review"))))


def predict_votes(training: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``p_up`` to ``reviews``: the upvote probability from a logistic regression on the review's terms.

    If ``training`` has only one class, no model can be fitted and every review gets the training upvote rate.
    If it has no labels at all, every review gets 0.5.
    """
    label = col("voted_up").cast("double").alias("label")
    examples = materialize(_with_term_features(training).select("features", label))
    n_examples, upvote_rate = examples.agg(count("*"), avg("label")).first()
    if upvote_rate in (None, 0, 1):
        return reviews.withColumn(
            "p_up", lit(0.5 if upvote_rate is None else upvote_rate)
        )
    model = LogisticRegression(
        regParam=REGULARIZATION_PENALTY / n_examples, standardization=False, maxIter=25
    ).fit(examples)
    predictions = model.transform(_with_term_features(reviews))
    return predictions.select(
        *reviews.columns, vector_to_array(col("probability"))[1].alias("p_up")
    )
