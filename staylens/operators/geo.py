"""Nearest hotels by great-circle distance, without pairing every hotel
with every other.

Places are put on the unit sphere as 3-D vectors and bucketed into cubic cells
whose edge halves from level to level. A place searches at a level that fits
its surroundings: take the finest cell around it that still holds more than
``k`` places. Its ``k`` nearest lie within that cell's diagonal, which is less
than two edges, so they all stand in the 3 x 3 x 3 block of cells of the next
coarser level, ties included. A crowded city is thus searched in small cells
and a lone place in large ones, and candidates grow in line with the places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import has_geo
from staylens.operators.joins import broadcast_if_small
from staylens.session import materialize

EARTH_RADIUS_KM = 6371.0
# Cell edges run from 2, where one block spans the sphere, to 2**-23, under a metre.
COARSEST, FINEST = -1, 23
PLACE = ["hotel_name", "hotel_address", "lat", "lng"]
_OTHER = ["other_name", "other_address", "other_lat", "other_lng"]


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def _with_vectors(places: DataFrame) -> DataFrame:
    phi, lam = F.radians("lat"), F.radians("lng")
    return places.select(*PLACE, (F.cos(phi) * F.cos(lam)).alias("_x"),
                         (F.cos(phi) * F.sin(lam)).alias("_y"), F.sin(phi).alias("_z"))


def _cells(level: Column) -> list[Column]:
    """The cell of a place at ``level``, as three numbers."""
    return [F.floor(F.col(f"_{a}") * F.pow(F.lit(2.0), level)).alias(f"_c{a}") for a in "xyz"]


def _offsets() -> Column:
    """The 27 cell offsets of a cell's 3 x 3 x 3 block."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                   for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])


def _at_levels(places: DataFrame, levels: Column) -> DataFrame:
    return places.withColumn("_level", F.explode(levels)).select("*", *_cells(F.col("_level")))


def candidate_pairs(places: DataFrame, k: int) -> DataFrame:
    """Pairs of a place and another one, among them the ``k`` nearest of each place."""
    cell = ["_level", "_cx", "_cy", "_cz"]
    places = materialize(_with_vectors(places))
    everywhere = _at_levels(places, F.sequence(F.lit(COARSEST + 1), F.lit(FINEST)))
    crowded = materialize(everywhere.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > k).drop("_n"))
    fitting = (everywhere.join(broadcast_if_small(crowded), cell, "left_semi")
               .groupBy(*PLACE).agg(F.max("_level").alias("_own")))
    asking = materialize(places.join(fitting, PLACE, "left")
                         .withColumn("_level", F.coalesce(F.col("_own") - 1, F.lit(COARSEST))).drop("_own"))
    blocks = (asking.select(*PLACE, "_level", *_cells(F.col("_level")), F.explode(_offsets()).alias("_o"))
              .select(*PLACE, "_level", *[(F.col(f"_c{a}") + F.col(f"_o.d{a}")).alias(f"_c{a}") for a in "xyz"]))
    used = [r["_level"] for r in asking.select("_level").distinct().collect()]
    others = (_at_levels(places, F.array(*[F.lit(level) for level in used]).cast("array<int>"))
              .select(*cell, *[F.col(a).alias(b) for a, b in zip(PLACE, _OTHER)]))
    same = [F.col(a) == F.col(b) for a, b in zip(PLACE, _OTHER)]
    return blocks.join(others, cell).where(~(same[0] & same[1] & same[2] & same[3])).select(*PLACE, *_OTHER)


def nearby_hotels(reviews: DataFrame, k: int = 5) -> DataFrame:
    """For each geotagged place (name, address, lat, lng), the places with
    ``rank <= k`` where rank = 1 + number of other places strictly nearer."""
    places = reviews.where(has_geo()).select(*PLACE).distinct()
    per_place = Window.partitionBy(*PLACE).orderBy("distance_km")
    return (candidate_pairs(places, k)
            .withColumn("distance_km", haversine_km("lat", "lng", "other_lat", "other_lng"))
            .withColumn("rank", F.rank().over(per_place).cast("int")).where(F.col("rank") <= k))
