"""Connected components of a link table, computed by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every node of
    ``links``, whose two columns hold the ends of each link. Nulls link nothing.

    Each turn ties every node to the smallest neighbour of its neighbours, with
    partial aggregation before each shuffle. It ends when a turn changes nothing,
    after a number of turns that grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    current = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                          .where(f"u <> v and `{a}` is not null and `{b}` is not null").distinct())
    state = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        current = materialize(large.join(smallest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        now = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == state:
            return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        state = now
