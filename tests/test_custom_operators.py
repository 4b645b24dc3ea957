"""The salted top-k and the grid nearest-neighbour search against brute force,
on small made-up inputs with a hot group, ties and awkward coordinates."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators.geo import EARTH_RADIUS_KM, PLACE, candidate_pairs, nearby_hotels
from staylens.operators.topk import top_k_with_ties


def test_top_k_with_ties_matches_plain_rank(spark):
    rng = random.Random(7)
    rows = [("hot", f"w{i}", rng.randint(1, 30)) for i in range(3000)]          # one hot group
    rows += [(f"g{g}", f"w{i}", rng.choice([5, 5, 5, 9])) for g in range(20) for i in range(12)]  # ties
    rows += [("single", "only", 1)]
    df = spark.createDataFrame(rows, "grp string, member string, n long")
    got = top_k_with_ties(df, ["grp"], F.desc("n"), 4, ["member"], salt_buckets=8)
    plain = (df.withColumn("rank", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("n"))).cast("int"))
             .where("rank <= 4"))
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def _brute(places, k):
    out = set()
    for p in places:
        d = sorted((_haversine(p[2:], q[2:]), q) for q in places if q != p)
        for dist, q in d:
            rank = 1 + sum(1 for e, _ in d if e < dist - 1e-9)
            if rank <= k:
                out.add((p[0], q[0], rank))
    return out


def test_nearby_hotels_matches_brute_force(spark):
    rng = random.Random(3)
    # Made-up places: a dense cluster, exact duplicates of position, points near
    # a pole and on both sides of the 180th meridian, and a lone far point.
    places = [(f"c{i}", "addr", 51.5 + rng.uniform(-0.02, 0.02), -0.1 + rng.uniform(-0.03, 0.03)) for i in range(30)]
    places += [("twin1", "a", 48.85, 2.35), ("twin2", "b", 48.85, 2.35), ("twin3", "c", 48.85, 2.35)]
    places += [("polar1", "x", 89.9, 10.0), ("polar2", "y", 89.95, -170.0)]
    places += [("east", "e", 10.0, 179.99), ("west", "w", 10.0, -179.99), ("far", "f", -45.0, 100.0)]
    rows = [(n, a, str(la), str(lo)) for n, a, la, lo in places]
    reviews = spark.createDataFrame(rows, "hotel_name string, hotel_address string, lat string, lng string") \
        .select("hotel_name", "hotel_address", F.col("lat").cast("double").alias("lat"),
                F.col("lng").cast("double").alias("lng"))
    got = {(r.hotel_name, r.other_name, r.rank) for r in nearby_hotels(reviews, k=3).collect()}
    assert got == _brute([(n, a, la, lo) for n, a, la, lo in places], 3)


def test_nearby_hotels_with_fewer_places_than_k(spark):
    # Made-up: two places only, so each has one neighbour whatever k is.
    reviews = spark.createDataFrame([("a", "x", 1.0, 1.0), ("b", "y", 2.0, 2.0)],
                                    "hotel_name string, hotel_address string, lat double, lng double")
    got = {(r.hotel_name, r.other_name, r.rank) for r in nearby_hotels(reviews, k=5).collect()}
    assert got == {("a", "b", 1), ("b", "a", 1)}


def test_broadcast_only_below_the_limit(spark):
    from staylens.operators.joins import broadcast_if_small, estimated_bytes
    small = spark.createDataFrame([("a", 1.0), ("bb", 2.0)], "term string, w double")
    assert estimated_bytes(small) == 2 * (16 + 8) + 3
    big = spark.range(1000).selectExpr("cast(id as string) as term")
    hinted = big.join(broadcast_if_small(small), "term")
    plain = big.join(broadcast_if_small(small, limit=10), "term")
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()


def test_candidates_grow_with_the_places_of_a_city(spark):
    # Made-up places, all in one city of about 10 km across, and a few outside it.
    rng = random.Random(11)
    pairs = {}
    for n in (1000, 4000):
        places = [(f"h{i}", "addr", 48.85 + rng.uniform(-0.05, 0.05), 2.35 + rng.uniform(-0.07, 0.07)) for i in range(n)]
        places += [(f"out{i}", "addr", 48.0 + i, 4.0) for i in range(3)]
        table = spark.createDataFrame(places, "hotel_name string, hotel_address string, lat double, lng double")
        pairs[n] = candidate_pairs(table.select(*PLACE), 5).count()
    assert pairs[4000] < 6 * pairs[1000]
    asked = places[:20] + places[-3:]
    got = {(r.hotel_name, r.other_name) for r in nearby_hotels(table, k=5).collect() if r.hotel_name in {p[0] for p in asked}}
    assert got == {(p[0], q[0]) for p in asked for q in sorted((q for q in places if q != p), key=lambda q: _haversine(p[2:], q[2:]))[:5]}
