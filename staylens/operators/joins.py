"""Broadcasting a small join side only after measuring it.

Adaptive execution also turns a join into a broadcast once it has measured
both sides, but only after the large side has been shuffled. For sides that
are small by construction (a capped vocabulary, per-term weights), measuring
first and broadcasting up front saves shuffling the large side at all; past
the limit the plan keeps an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side broadcast up front, in estimated bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Rough in-memory size: string and binary lengths, 8 bytes per array element
    or its fields and per other field, and 16 per row, from one aggregate over ``df``."""
    sizes = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.length(F.col(f"`{field.name}`")), F.lit(0)))
        elif isinstance(field.dataType, T.ArrayType):
            element = field.dataType.elementType
            width = 16 + 8 * len(element) if isinstance(element, T.StructType) else 8
            sizes.append(F.coalesce(F.size(F.col(f"`{field.name}`")), F.lit(0)) * width + 16)
        else:
            sizes.append(F.lit(8))
    row = sizes[0]
    for s in sizes[1:]:
        row = row + s
    total = df.agg(F.sum(row.cast("long"))).collect()[0][0]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its measured size is within ``limit``.
    Meant for materialised or cheap inputs, since measuring evaluates them."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df
