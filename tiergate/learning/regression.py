"""Bag-of-words ridge regression shared by the price and rating models."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Enough buckets per distinct word to keep hash collisions rare. A vector of the maximum size takes 8 MB.
HASH_BUCKETS_PER_WORD = 32
MIN_SLOTS, MAX_SLOTS = 2**14, 2**20

HASH_BUCKETS_PER_CATEGORY = 16
MAX_ITERATIONS = 60


def category_words(name: str) -> Column:
    """Encode a categorical column's value as several distinct tokens.

    This limits the impact of any single hash collision. It also spreads the L2 penalty over several
    buckets, so the model attributes an effect to the category rather than to a co-occurring word.
    """
    return F.array(
        *[
            F.concat_ws(" ", F.lit(f"{name} {i}"), name)
            for i in range(HASH_BUCKETS_PER_CATEGORY)
        ]
    )


def fit_and_predict(
    train_df: DataFrame,
    scoring_df: DataFrame,
    as_shares: bool = False,
    penalty: float = 1.0,
    fallback: float = 0.0,
) -> DataFrame:
    """Fit a model of `label` on the `words` array and add `prediction` to `scoring_df`.

    There is no minimum term frequency: all words are hashed into a sparse vector that scales with the
    vocabulary size. `as_shares` L1-normalizes the word counts. `penalty` is the L2 regularization
    strength, roughly in units of training rows, so it has less effect on frequent words. Predictions
    are clipped to the range of the training labels. If all labels are equal, that label is predicted;
    if there are none, `fallback` is used.
    """
    label_stats = train_df.agg(
        F.count("*"), F.stddev("label"), F.min("label"), F.max("label")
    )
    n_rows, label_stddev, min_label, max_label = label_stats.first()
    if min_label == max_label:
        return scoring_df.withColumn(
            "prediction", F.lit(fallback if min_label is None else float(min_label))
        )

    (n_words,) = (
        train_df.select(F.explode("words").alias("word"))
        .agg(F.approx_count_distinct("word"))
        .first()
    )
    n_features = min(max(HASH_BUCKETS_PER_WORD * n_words, MIN_SLOTS), MAX_SLOTS)

    def with_features(df: DataFrame) -> DataFrame:
        # Hash each word twice, so it still has its own bucket if it collides with a more frequent word.
        df = df.withColumn(
            "twice",
            F.concat(
                "words", F.transform("words", lambda word: F.concat(word, F.lit(" ")))
            ),
        )
        hashed = HashingTF(
            numFeatures=n_features, inputCol="twice", outputCol="counts"
        ).transform(df)
        return Normalizer(p=1.0, inputCol="counts", outputCol="shares").transform(
            hashed
        )

    model = LinearRegression(
        featuresCol="shares" if as_shares else "counts",
        # Rescale because Spark divides the penalty by the label standard deviation and averages the loss.
        regParam=penalty * label_stddev / n_rows,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        standardization=False,
    ).fit(with_features(train_df))
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.transform(with_features(scoring_df)).select(
        *scoring_df.columns, clipped.alias("prediction")
    )
