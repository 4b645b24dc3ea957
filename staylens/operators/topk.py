"""Top-k per group with ties, without gathering a hot group into one task.

``rank = 1 + number of members of the group with a strictly better value``;
members with ``rank <= k`` are kept, so every tie at the cut appears.

A plain ``rank()`` window sorts each whole group inside one task. When one
group holds a large share of the members (one hotel with a tenth of all
reviews, say) that task becomes the job's tail. Here the members of a group
are first spread over ``salt_buckets`` sub-groups by a hash of their identity,
each sub-group keeps its own top k with ties, and only those candidates meet
in the final per-group window. The result is exact: a member's true rank is at
least its rank within its sub-group, so no true top-k member is cut early, and
every member that beats a true top-k member is itself a candidate, so the
final ranks of the kept rows are their true ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: list[str], order: Column, k: int,
                    member_cols: list[str], salt_buckets: int = 32,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the rows of each group whose rank by ``order`` is at most ``k``.

    ``order`` sorts best first (for example ``F.desc("n")``); ``member_cols``
    identify a member within its group and are hashed to pick its sub-group.
    """
    salt = (F.xxhash64(*[F.col(c) for c in member_cols]) % salt_buckets).alias("_salt")
    local = Window.partitionBy(*group_cols, "_salt").orderBy(order)
    candidates = (df.withColumn("_salt", salt)
                  .withColumn("_local_rank", F.rank().over(local))
                  .where(F.col("_local_rank") <= k)
                  .drop("_local_rank", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(order)
    return (candidates.withColumn(rank_col, F.rank().over(final).cast("int"))
            .where(F.col(rank_col) <= k))
