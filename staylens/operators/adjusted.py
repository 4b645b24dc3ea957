"""Hotel scores corrected for who reviewed the hotel.

Each score is taken as the sum of a hotel's effect and one of the reviewer's nationality,
with the effects that fit all scores best in least squares. For given nationality effects
the best hotel effects are plain means, so only the former are searched for, by
conjugate gradients. Every turn works on the pairs of hotel and nationality, which are
few beside the reviews, and ends in one small row for each nationality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import exact_sum, mean_of_sums
from staylens.operators.components import connected_components
from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

# The search ends when the square of the error has fallen by this factor.
PRECISION = 1e-26
MOST_TURNS = 500


def _spread(pairs: DataFrame, effects: DataFrame, value: Column) -> DataFrame:
    """How far ``value`` of each nationality stands out from the mean of the hotels that it
    reviewed, summed over its reviews: ``nationality, spread``."""
    known = pairs.join(broadcast_if_small(effects.select("nationality", value.alias("value"))), "nationality")
    means = known.groupBy("hotel_name").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    return known.join(means, "hotel_name").groupBy("nationality").agg(F.sum(F.col("n") * (F.col("value") - F.col("mean"))).alias("spread"))


def nationality_effects(pairs: DataFrame) -> DataFrame:
    """``nationality, n, effect`` for ``pairs`` (hotel_name, nationality, n reviews, score
    sum). Effects are fixed but for a constant in each group of linked nationalities."""
    means = pairs.groupBy("hotel_name").agg((F.sum("score") / F.sum("n")).alias("mean"))
    at = materialize(pairs.join(means, "hotel_name").groupBy("nationality").agg(
        F.sum("n").cast("double").alias("n"), F.sum(F.col("score") - F.col("n") * F.col("mean")).alias("rest"))
        .select("nationality", "n", F.lit(0.0).alias("effect"), "rest", (F.col("rest") / F.col("n")).alias("way")))
    error = first = at.agg(F.sum(F.col("rest") ** 2 / F.col("n"))).first()[0] or 0.0
    for _ in range(MOST_TURNS):
        if error <= first * PRECISION:
            break
        at = materialize(at.join(_spread(pairs, at, F.col("way")), "nationality"))
        step = error / at.agg(F.sum(F.col("way") * F.col("spread"))).first()[0]
        at = at.select("nationality", "n", (F.col("effect") + step * F.col("way")).alias("effect"), (F.col("rest") - step * F.col("spread")).alias("rest"), "way")
        before, error = error, at.agg(F.sum(F.col("rest") ** 2 / F.col("n"))).first()[0]
        at = at.withColumn("way", F.col("rest") / F.col("n") + error / before * F.col("way"))
    return at.select("nationality", "n", "effect")


def adjusted_hotel_scores(reviews: DataFrame) -> DataFrame:
    """``hotel_name, n_reviews, avg_score, adjusted_score`` over reviews with a score and a
    nationality. The nationalities' effects average 0 over all reviews, or over those
    of each group where no review links hotels and nationalities of different groups."""
    pairs = materialize(reviews.where(F.col("reviewer_score").isNotNull() & F.col("reviewer_nationality").isNotNull())
                        .groupBy("hotel_name", F.col("reviewer_nationality").alias("nationality"))
                        .agg(F.count(F.lit(1)).alias("n"), exact_sum("reviewer_score").alias("exact"), F.sum("reviewer_score").alias("score")))
    effects = materialize(nationality_effects(pairs))
    first = pairs.groupBy("hotel_name").agg(F.min("nationality").alias("first"))
    groups = connected_components(pairs.join(first, "hotel_name").select("nationality", "first").distinct()).withColumnRenamed("node", "nationality")
    grouped = materialize(effects.join(groups, "nationality", "left").withColumn("component", F.coalesce("component", "nationality")))
    means = grouped.groupBy("component").agg((F.sum(F.col("n") * F.col("effect")) / F.sum("n")).alias("mean"))
    centred = materialize(grouped.join(means, "component").select("nationality", (F.col("effect") - F.col("mean")).alias("effect")))
    return pairs.join(broadcast_if_small(centred), "nationality").groupBy("hotel_name").agg(
        F.sum("n").alias("n_reviews"), mean_of_sums("exact", "n").alias("avg_score"),
        (F.sum(F.col("score") - F.col("n") * F.col("effect")) / F.sum("n")).alias("adjusted_score"))
