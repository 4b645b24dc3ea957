"""A model that predicts a review's score from the rest of the review.

Every review becomes a set of items such as ``complaint: dirty`` or ``nationality:
Ireland``; numbers become items by range. A linear model over the items then gives each
of them an effect in score points, which also tells what influences the score.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.expressions import trimmed_nationality
from staylens.plans.sentiment import SPLIT_SEED, split_train_test, tokens
from staylens.plans.tables import reviews
from staylens.session import materialize

# The most frequent items of the train rows that get an effect of their own.
MAX_ITEMS = 20_000
# How many reviews without any effect each item starts from. An item in as many reviews
# keeps about half of the effect seen in them, so rare words cannot learn single scores.
PRIOR_REVIEWS = 50


def _items(name: str, values: Column) -> Column:
    known = F.filter(F.coalesce(values, F.array().cast("array<string>")), F.isnotnull)
    return F.transform(F.array_distinct(known), lambda v: F.concat(F.lit(f"{name}: "), v))


def _range_of(c: str) -> Column:
    """0, 1, 2-3, 4-7, ... by the lowest number of the range; ``unknown`` if null or negative."""
    power = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(F.col(c), F.lit(1)))))
    return F.array(F.when(F.col(c) == 0, "0").when(F.col(c) > 0, power.cast("long").cast("string")).otherwise("unknown"))


def with_items(rows: DataFrame) -> DataFrame:
    """Typed reviews with their ``items``. The score is not among them."""
    return rows.withColumn("items", F.concat(
        _items("complaint", tokens("negative_review")), _items("praise", tokens("positive_review")), _items("tag", F.col("tags")),
        _items("nationality", F.array(trimmed_nationality())), _items("hotel", F.array("hotel_name")),
        _items("listed score", F.array(F.col("average_score").cast("string"))),
        _items("words of complaint from", _range_of("negative_word_count")), _items("words of praise from", _range_of("positive_word_count")),
        _items("reviews by the guest from", _range_of("reviewer_review_count"))))


def predict_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Typed reviews with their ``predicted_score``."""
    return model.transform(with_items(rows)).drop("items", "features")


def fit_score_model(train: DataFrame, max_items: int = MAX_ITEMS, prior_reviews: float = PRIOR_REVIEWS) -> tuple[PipelineModel, DataFrame]:
    """Fit the model on the ``items`` and scores of reviews that all have a score.

    Also returns ``input, value, effect, influence``: what an item adds to the predicted
    score, and how far it moves the scores of all reviews (its effect times its standard
    deviation), so that a strong but rare word ranks below a common one.
    """
    counter = CountVectorizer(inputCol="items", outputCol="features", vocabSize=max_items, minDF=1.0, binary=True).fit(train)
    featured = counter.transform(train).select("features", "reviewer_score").persist()
    line = LinearRegression(featuresCol="features", labelCol="reviewer_score", predictionCol="predicted_score", solver="l-bfgs",
                            standardization=False, regParam=prior_reviews / featured.count(), maxIter=50).fit(featured)
    spread = featured.select(Summarizer.std(F.col("features")).alias("std")).first()["std"]
    featured.unpersist()
    effects = [(*item.split(": ", 1), float(effect), float(abs(effect) * std))
               for item, effect, std in zip(counter.vocabulary, line.coefficients.toArray(), spread.toArray())]
    return (PipelineModel(stages=[counter, line]),
            train.sparkSession.createDataFrame(effects, "input string, value string, effect double, influence double"))


def input_influence(effects: DataFrame) -> DataFrame:
    """``input, influence`` of whole inputs, strongest first: the root of the summed squares
    of their items, as if items came independently of each other."""
    return (effects.groupBy("input").agg(F.sqrt(F.sum(F.col("influence") * F.col("influence"))).alias("influence"))
            .orderBy(F.desc("influence"), "input"))


def predict_reviewer_score(spark: SparkSession, tables_dir: str, train: float = 0.7, seed: int = SPLIT_SEED,
                           model_dir: str | None = None, effects_dir: str | None = None) -> DataFrame:
    """Train on about ``train`` of the scored reviews and judge on the others: ``n_train,
    n_test, rmse, baseline_rmse``, the baseline being the mean score of the train rows.

    The split hashes all columns, so equal reviews fall on the same side. The model is
    saved in ``model_dir`` and the effects of all items in ``effects_dir`` when given.
    Without train rows nothing is fitted or saved, and both errors are null.
    """
    scored = reviews(spark, tables_dir).where("reviewer_score is not null")
    split = split_train_test(scored.withColumn("_row", F.xxhash64(*scored.columns)), train, seed, "_row")
    split = materialize(with_items(split).select("items", "reviewer_score", "split"))
    fit_rows, test_rows = split.where("split = 'train'"), split.where("split = 'test'")
    n_train, mean = fit_rows.agg(F.count(F.lit(1)), F.avg("reviewer_score")).first()
    if not n_train:
        return test_rows.agg(F.lit(0).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                             F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("baseline_rmse"))
    model, effects = fit_score_model(fit_rows)
    if model_dir is not None:
        model.write().save(model_dir)
    if effects_dir is not None:
        effects.write.mode("errorifexists").parquet(effects_dir)

    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("reviewer_score") - guess, F.lit(2.0))))

    return model.transform(test_rows).agg(
        F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        error(F.col("predicted_score")).alias("rmse"), error(F.lit(mean)).alias("baseline_rmse"))
