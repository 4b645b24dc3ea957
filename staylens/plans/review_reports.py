"""Review analytics as table-level jobs.

Each job reads ``hotel_reviews`` from ``tables_dir``, types it, runs one
operator with the defaults below and returns the result; ``out`` also writes
it. Next to each job is its reference SQL in the DuckDB dialect over the same
stored table, which the test suite compares the job against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.functions.text import STOP_WORDS
from staylens.operators import adjusted, geo, hotels, scores, similar, tags, text
from staylens.plans.tables import finish, raw_reviews, reviews
from staylens.sources.reviews import PARSE_REVIEWS_SQL

# The hotel the single-hotel reports show when the caller names none: the
# busiest hotel of the sample review tables.
DEFAULT_HOTEL = "Fairholm Wood Retreat by the Park"

_R = f"WITH r AS ({PARSE_REVIEWS_SQL})\n"
_STOP = "[" + ", ".join("'" + w + "'" for w in STOP_WORDS) + "]"
_COUNTRY = """CASE
  WHEN regexp_replace(hotel_address, '\\s+$', '') = 'United Kingdom' OR ends_with(regexp_replace(hotel_address, '\\s+$', ''), ' United Kingdom') THEN 'United Kingdom'
  WHEN regexp_replace(hotel_address, '\\s+$', '') = 'France' OR ends_with(regexp_replace(hotel_address, '\\s+$', ''), ' France') THEN 'France'
  WHEN regexp_replace(hotel_address, '\\s+$', '') = 'Italy' OR ends_with(regexp_replace(hotel_address, '\\s+$', ''), ' Italy') THEN 'Italy'
  WHEN regexp_replace(hotel_address, '\\s+$', '') = 'Spain' OR ends_with(regexp_replace(hotel_address, '\\s+$', ''), ' Spain') THEN 'Spain'
  WHEN regexp_replace(hotel_address, '\\s+$', '') = 'Austria' OR ends_with(regexp_replace(hotel_address, '\\s+$', ''), ' Austria') THEN 'Austria'
  WHEN regexp_replace(hotel_address, '\\s+$', '') = 'Netherlands' OR ends_with(regexp_replace(hotel_address, '\\s+$', ''), ' Netherlands') THEN 'Netherlands'
END"""


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,6))) AS DOUBLE) / count({c})"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# ---------------------------------------------------------------- typing

def parse_reviews(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The typed review table; with ``out`` it is stored for later jobs."""
    return finish(reviews(spark, tables_dir), out)


PARSE_REVIEWS_REFERENCE_SQL = PARSE_REVIEWS_SQL


# ---------------------------------------------------------------- words

def negative_word_counts(spark: SparkSession, tables_dir: str, hotel: str | None = None,
                         out: str | None = None) -> DataFrame:
    return finish(text.negative_word_counts(reviews(spark, tables_dir), hotel), out)


def positive_word_counts(spark: SparkSession, tables_dir: str, hotel: str | None = None,
                         out: str | None = None) -> DataFrame:
    return finish(text.positive_word_counts(reviews(spark, tables_dir), hotel), out)


def _word_count_sql(column: str) -> str:
    return _R + f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(lower({column}), ' ')) AS word FROM r)
WHERE NOT list_contains({_STOP}, word)
GROUP BY word"""


NEGATIVE_WORD_COUNTS_SQL = _word_count_sql("negative_review")
POSITIVE_WORD_COUNTS_SQL = _word_count_sql("positive_review")


def recent_reviews(spark: SparkSession, tables_dir: str, hotel: str = DEFAULT_HOTEL.lower(),
                   days: int = 90, out: str | None = None) -> DataFrame:
    return finish(text.recent_reviews(reviews(spark, tables_dir), hotel, days), out)


RECENT_REVIEWS_SQL = _R + f"""
SELECT CASE WHEN lower(negative_review) = 'no negative' THEN positive_review
            WHEN lower(positive_review) = 'no positive' THEN negative_review
            ELSE negative_review || chr(10) || positive_review END AS review_text
FROM r WHERE lower(hotel_name) = lower({_q(DEFAULT_HOTEL.lower())}) AND days_since_review < 90"""


def negative_words_by_nationality(spark: SparkSession, tables_dir: str,
                                  out: str | None = None) -> DataFrame:
    return finish(text.negative_words_by_nationality(reviews(spark, tables_dir)), out)


NEGATIVE_WORDS_BY_NATIONALITY_SQL = _R + f"""
SELECT nationality, word, count(*) AS n FROM (
  SELECT trim(reviewer_nationality) AS nationality,
         unnest(string_split(lower(negative_review), ' ')) AS word
  FROM r WHERE reviewer_nationality IS NOT NULL)
WHERE NOT list_contains({_STOP}, word)
GROUP BY nationality, word"""


def top_complaints_per_hotel(spark: SparkSession, tables_dir: str, k: int = 10,
                             out: str | None = None) -> DataFrame:
    return finish(text.top_complaints_per_hotel(reviews(spark, tables_dir), k), out)


TOP_COMPLAINTS_PER_HOTEL_SQL = _R + f"""
SELECT hotel_name, word, n, rank FROM (
  SELECT hotel_name, word, n, CAST(rank() OVER (PARTITION BY hotel_name ORDER BY n DESC) AS INTEGER) AS rank
  FROM (SELECT hotel_name, word, count(*) AS n FROM (
          SELECT hotel_name, unnest(string_split(lower(negative_review), ' ')) AS word FROM r)
        WHERE NOT list_contains({_STOP}, word) GROUP BY hotel_name, word))
WHERE rank <= 10"""


def word_score_impact(spark: SparkSession, tables_dir: str, min_reviews: int = 50,
                      out: str | None = None) -> DataFrame:
    return finish(text.word_score_impact(reviews(spark, tables_dir), min_reviews), out)


WORD_SCORE_IMPACT_SQL = _R + f"""
, s AS (SELECT row_number() OVER () AS rid, * FROM r WHERE reviewer_score IS NOT NULL)
, w AS (SELECT DISTINCT rid, reviewer_score, word FROM (
          SELECT rid, reviewer_score, unnest(list_concat(string_split(lower(negative_review), ' '),
                                                         string_split(lower(positive_review), ' '))) AS word
          FROM s) WHERE NOT list_contains({_STOP}, word))
SELECT word, count(*) AS n_reviews, {_mean('reviewer_score')} AS avg_score,
       {_mean('reviewer_score')} - (SELECT {_mean('reviewer_score')} FROM s) AS lift
FROM w GROUP BY word HAVING count(*) >= 50"""


def word_count_check(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(text.word_count_check(raw_reviews(spark, tables_dir)), out)


WORD_COUNT_CHECK_SQL = """
WITH sides AS (
  SELECT hotel_name, review_date, 'negative' AS side,
    CASE WHEN regexp_full_match(review_total_negative_word_counts, '-?[0-9]+')
         THEN TRY_CAST(review_total_negative_word_counts AS INTEGER) END AS declared,
    CASE WHEN negative_review IS NULL OR negative_review IN ('No Negative', 'no negative') THEN 0
         ELSE len(list_filter(string_split(negative_review, ' '), lambda x: x <> '')) END AS actual
  FROM hotel_reviews
  UNION ALL
  SELECT hotel_name, review_date, 'positive' AS side,
    CASE WHEN regexp_full_match(review_total_positive_word_counts, '-?[0-9]+')
         THEN TRY_CAST(review_total_positive_word_counts AS INTEGER) END AS declared,
    CASE WHEN positive_review IS NULL OR positive_review IN ('No Positive', 'no positive') THEN 0
         ELSE len(list_filter(string_split(positive_review, ' '), lambda x: x <> '')) END AS actual
  FROM hotel_reviews)
SELECT hotel_name, review_date, side, declared, CAST(actual AS INTEGER) AS actual
FROM sides WHERE declared IS NULL OR declared <> actual"""


def approx_top_negative_words(spark: SparkSession, tables_dir: str, k: int = 50,
                              out: str | None = None) -> DataFrame:
    return finish(text.approx_top_negative_words(reviews(spark, tables_dir), k), out)


# ---------------------------------------------------------------- hotels

def hotels_in_country(spark: SparkSession, tables_dir: str, country: str = "France",
                      out: str | None = None) -> DataFrame:
    return finish(hotels.hotels_in_country(reviews(spark, tables_dir), country), out)


HOTELS_IN_COUNTRY_SQL = _R + """
SELECT DISTINCT hotel_name, hotel_address, average_score, lat, lng FROM r
WHERE contains(hotel_address, 'France') AND lat IS NOT NULL AND lng IS NOT NULL"""


def hotel_scores_in_country(spark: SparkSession, tables_dir: str, country: str = "United Kingdom",
                            out: str | None = None) -> DataFrame:
    return finish(hotels.hotel_scores_in_country(reviews(spark, tables_dir), country), out)


HOTEL_SCORES_IN_COUNTRY_SQL = _R + """
SELECT DISTINCT hotel_name, average_score FROM r
WHERE regexp_replace(hotel_address, '\\s+$', '') = 'United Kingdom'
   OR ends_with(regexp_replace(hotel_address, '\\s+$', ''), ' United Kingdom')"""


def positive_review_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.positive_review_counts(reviews(spark, tables_dir)), out)


def negative_review_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.negative_review_counts(reviews(spark, tables_dir)), out)


POSITIVE_REVIEW_COUNTS_SQL = _R + """
SELECT hotel_name, count(*) AS n_reviews FROM r
WHERE length(positive_review) > 0 AND lower(positive_review) <> 'no positive' GROUP BY hotel_name"""

NEGATIVE_REVIEW_COUNTS_SQL = _R + """
SELECT hotel_name, count(*) AS n_reviews FROM r
WHERE length(negative_review) > 0 AND lower(negative_review) <> 'no negative' GROUP BY hotel_name"""


def likes_dislikes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.likes_dislikes(reviews(spark, tables_dir)), out)


LIKES_DISLIKES_SQL = _R + """
SELECT hotel_name, count(*) AS n_reviews,
  count(*) FILTER (WHERE length(positive_review) > 0 AND lower(positive_review) <> 'no positive') AS n_positive,
  count(*) FILTER (WHERE length(negative_review) > 0 AND lower(negative_review) <> 'no negative') AS n_negative
FROM r GROUP BY hotel_name"""


def hotels_by_min_score(spark: SparkSession, tables_dir: str, min_score: float = 8.5,
                        out: str | None = None) -> DataFrame:
    return finish(hotels.hotels_by_min_score(reviews(spark, tables_dir), min_score), out)


HOTELS_BY_MIN_SCORE_SQL = _R + """
SELECT DISTINCT hotel_name, hotel_address, average_score, lat, lng FROM r WHERE average_score >= 8.5"""


def hotels_by_min_reviews(spark: SparkSession, tables_dir: str, min_reviews: int = 50,
                          out: str | None = None) -> DataFrame:
    return finish(hotels.hotels_by_min_reviews(reviews(spark, tables_dir), min_reviews), out)


HOTELS_BY_MIN_REVIEWS_SQL = _R + """
SELECT hotel_name, hotel_address, average_score, lat, lng, count(*) AS n_reviews FROM r
GROUP BY ALL HAVING count(*) >= 50"""


def search_hotels(spark: SparkSession, tables_dir: str, country: str | None = "united kingdom",
                  min_score: float | None = 8.0, min_reviews: int | None = 20,
                  out: str | None = None) -> DataFrame:
    return finish(hotels.search_hotels(reviews(spark, tables_dir), country, min_score, min_reviews), out)


SEARCH_HOTELS_SQL = _R + """
SELECT hotel_name, hotel_address, average_score, lat, lng FROM r
WHERE lat IS NOT NULL AND lng IS NOT NULL AND contains(lower(hotel_address), 'united kingdom')
  AND average_score >= 8.0
GROUP BY ALL HAVING count(*) >= 20"""


def search_hotels_with_tag(spark: SparkSession, tables_dir: str, country: str | None = "united kingdom",
                           min_score: float | None = 8.0, min_reviews: int | None = 20,
                           tag: str | None = "Family Room", out: str | None = None) -> DataFrame:
    return finish(hotels.search_hotels(reviews(spark, tables_dir), country, min_score,
                                       min_reviews, tag), out)


SEARCH_HOTELS_WITH_TAG_SQL = _R + """
SELECT hotel_name, hotel_address, average_score, lat, lng FROM r
WHERE lat IS NOT NULL AND lng IS NOT NULL AND contains(lower(hotel_address), 'united kingdom')
  AND average_score >= 8.0
GROUP BY ALL HAVING count(*) >= 20 AND bool_or(list_contains(tags, 'Family Room'))"""


def hotel_listings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.hotel_listings(reviews(spark, tables_dir)), out)


HOTEL_LISTINGS_SQL = _R + """
SELECT hotel_name, hotel_address, average_score, lat, lng, count(*) AS n_reviews,
  min(review_date) AS first_review, max(review_date) AS last_review,
  max(total_number_of_reviews) AS total_number_of_reviews,
  max(additional_number_of_scoring) AS additional_number_of_scoring
FROM r GROUP BY ALL"""


def listed_vs_observed_score(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.listed_vs_observed_score(reviews(spark, tables_dir)), out)


LISTED_VS_OBSERVED_SCORE_SQL = _R + f"""
SELECT hotel_name, hotel_address, average_score, lat, lng, count(*) AS n_reviews,
  {_mean('reviewer_score')} AS observed_score,
  {_mean('reviewer_score')} - average_score AS gap
FROM r WHERE reviewer_score IS NOT NULL GROUP BY hotel_name, hotel_address, average_score, lat, lng"""


def hotel_league_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.hotel_league_table(reviews(spark, tables_dir)), out)


HOTEL_LEAGUE_TABLE_SQL = _R + """
SELECT *, CAST(rank() OVER (ORDER BY average_score DESC) AS INTEGER) AS rank FROM (
  SELECT DISTINCT hotel_name, hotel_address, average_score, lat, lng FROM r
  WHERE average_score IS NOT NULL)"""


def hotels_per_country(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.hotels_per_country(reviews(spark, tables_dir)), out)


HOTELS_PER_COUNTRY_SQL = _R + f"""
SELECT country, count(DISTINCT (hotel_name, hotel_address, average_score, lat, lng)) AS n_listings,
  count(DISTINCT hotel_name) AS n_hotel_names, count(*) AS n_reviews
FROM (SELECT {_COUNTRY} AS country, * FROM r) GROUP BY country"""


def hotel_map_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(hotels.hotel_map_cells(reviews(spark, tables_dir)), out)


HOTEL_MAP_CELLS_SQL = _R + f"""
SELECT CAST(floor(lat / 0.01) AS INTEGER) AS cell_lat, CAST(floor(lng / 0.01) AS INTEGER) AS cell_lng,
  count(*) AS n_listings, {_mean('average_score')} AS avg_listed_score
FROM (SELECT DISTINCT hotel_name, hotel_address, average_score, lat, lng FROM r
      WHERE lat IS NOT NULL AND lng IS NOT NULL)
GROUP BY 1, 2"""


# ---------------------------------------------------------------- scores

def score_by_nationality(spark: SparkSession, tables_dir: str, min_reviews: int = 100,
                         out: str | None = None) -> DataFrame:
    return finish(scores.score_by_nationality(reviews(spark, tables_dir), min_reviews), out)


SCORE_BY_NATIONALITY_SQL = _R + f"""
SELECT reviewer_nationality, {_mean('reviewer_score')} AS avg_score FROM r
WHERE reviewer_score IS NOT NULL AND reviewer_nationality IS NOT NULL
GROUP BY reviewer_nationality HAVING count(*) >= 100"""


def score_by_experience(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(scores.score_by_experience(reviews(spark, tables_dir)), out)


SCORE_BY_EXPERIENCE_SQL = _R + f"""
SELECT lo || '-' || (lo + 10) AS bucket, count(*) AS n_reviews, {_mean('reviewer_score')} AS avg_score
FROM r JOIN range(0, 200, 10) b(lo) ON reviewer_review_count BETWEEN lo AND lo + 10
WHERE reviewer_score IS NOT NULL
GROUP BY lo"""


def daily_score(spark: SparkSession, tables_dir: str, hotel: str = DEFAULT_HOTEL.upper(),
                out: str | None = None) -> DataFrame:
    return finish(scores.daily_score(reviews(spark, tables_dir), hotel), out)


DAILY_SCORE_SQL = _R + f"""
SELECT review_date, {_mean('reviewer_score')} AS avg_score FROM r
WHERE lower(hotel_name) = lower({_q(DEFAULT_HOTEL.upper())})
  AND review_date IS NOT NULL AND reviewer_score IS NOT NULL
GROUP BY review_date"""


def monthly_score(spark: SparkSession, tables_dir: str, hotel: str = DEFAULT_HOTEL,
                  out: str | None = None) -> DataFrame:
    return finish(scores.monthly_score(reviews(spark, tables_dir), hotel), out)


MONTHLY_SCORE_SQL = _R + f"""
SELECT CAST(date_trunc('month', review_date) AS DATE) AS review_month, {_mean('reviewer_score')} AS avg_score FROM r
WHERE lower(hotel_name) = lower({_q(DEFAULT_HOTEL)})
  AND review_date IS NOT NULL AND reviewer_score IS NOT NULL
GROUP BY 1"""


def monthly_score_all_hotels(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(scores.monthly_score_all_hotels(reviews(spark, tables_dir)), out)


MONTHLY_SCORE_ALL_HOTELS_SQL = _R + f"""
SELECT hotel_name, CAST(date_trunc('month', review_date) AS DATE) AS review_month, count(*) AS n_reviews,
  {_mean('reviewer_score')} AS avg_score FROM r
WHERE review_date IS NOT NULL AND reviewer_score IS NOT NULL GROUP BY 1, 2"""


def review_volume_rollup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(scores.review_volume_rollup(reviews(spark, tables_dir)), out)


REVIEW_VOLUME_ROLLUP_SQL = _R + f"""
SELECT CASE grouping(country, review_month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END AS level,
  country, review_month, count(*) AS n_reviews, {_mean('reviewer_score')} AS avg_score
FROM (SELECT {_COUNTRY} AS country, CAST(date_trunc('month', review_date) AS DATE) AS review_month, reviewer_score FROM r)
GROUP BY ROLLUP (country, review_month)"""


def score_moving_average(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(scores.score_moving_average(reviews(spark, tables_dir)), out)


SCORE_MOVING_AVERAGE_SQL = _R + """
, d AS (SELECT hotel_name, review_date, sum(CAST(reviewer_score AS DECIMAL(18,6))) AS s, count(*) AS n
        FROM r WHERE review_date IS NOT NULL AND reviewer_score IS NOT NULL GROUP BY 1, 2)
SELECT a.hotel_name, a.review_date, sum(b.n) AS n_window, CAST(sum(b.s) AS DOUBLE) / sum(b.n) AS avg_window
FROM d a JOIN d b ON a.hotel_name = b.hotel_name
  AND b.review_date BETWEEN a.review_date - INTERVAL 29 DAY AND a.review_date
GROUP BY 1, 2"""


def nationality_score_gap(spark: SparkSession, tables_dir: str, min_reviews: int = 20,
                          out: str | None = None) -> DataFrame:
    return finish(scores.nationality_score_gap(reviews(spark, tables_dir), min_reviews), out)


NATIONALITY_SCORE_GAP_SQL = _R + f"""
, s AS (SELECT hotel_name, trim(reviewer_nationality) AS nationality, reviewer_score FROM r
        WHERE reviewer_score IS NOT NULL AND reviewer_nationality IS NOT NULL)
, h AS (SELECT hotel_name, {_mean('reviewer_score')} AS hotel_avg FROM s GROUP BY 1)
SELECT s.hotel_name, nationality, count(*) AS n_reviews, {_mean('reviewer_score')} AS avg_score,
  {_mean('reviewer_score')} - any_value(hotel_avg) AS gap
FROM s JOIN h USING (hotel_name) GROUP BY 1, 2 HAVING count(*) >= 20"""


def score_by_nationality_and_country(spark: SparkSession, tables_dir: str, min_reviews: int = 30,
                                     out: str | None = None) -> DataFrame:
    return finish(scores.score_by_nationality_and_country(reviews(spark, tables_dir), min_reviews), out)


SCORE_BY_NATIONALITY_AND_COUNTRY_SQL = _R + f"""
SELECT {_COUNTRY} AS country, trim(reviewer_nationality) AS nationality, count(*) AS n_reviews,
  {_mean('reviewer_score')} AS avg_score
FROM r WHERE reviewer_score IS NOT NULL AND reviewer_nationality IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 30"""


def approx_score_quantiles(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(scores.approx_score_quantiles(reviews(spark, tables_dir)), out)


def approx_distinct_nationalities(spark: SparkSession, tables_dir: str,
                                  out: str | None = None) -> DataFrame:
    return finish(scores.approx_distinct_nationalities(reviews(spark, tables_dir)), out)


def hotel_score_trend(spark: SparkSession, tables_dir: str, min_months: int = 3,
                      out: str | None = None) -> DataFrame:
    """Per hotel: months with reviews and the yearly slope of monthly mean score."""
    return finish(scores.score_trend(reviews(spark, tables_dir), min_months), out)


HOTEL_SCORE_TREND_SQL = _R + f"""
, m AS (SELECT hotel_name, CAST(date_trunc('month', review_date) AS DATE) AS review_month,
          {_mean('reviewer_score')} AS a
        FROM r WHERE review_date IS NOT NULL AND reviewer_score IS NOT NULL GROUP BY 1, 2)
SELECT hotel_name, count(*) AS n_months, min(review_month) AS first_month, max(review_month) AS last_month,
  regr_slope(a, CAST(year(review_month) * 12 + month(review_month) AS DOUBLE)) * 12.0 AS slope_per_year
FROM m GROUP BY hotel_name HAVING count(*) >= 3"""


# ---------------------------------------------------------------- tags

def hotel_tags(spark: SparkSession, tables_dir: str, hotel: str = DEFAULT_HOTEL,
               out: str | None = None) -> DataFrame:
    return finish(tags.hotel_tags(reviews(spark, tables_dir), hotel), out)


HOTEL_TAGS_SQL = _R + f"""
SELECT DISTINCT unnest(tags) AS tag FROM r WHERE hotel_name = {_q(DEFAULT_HOTEL)}"""


def hotel_tags_by_category(spark: SparkSession, tables_dir: str, hotel: str = DEFAULT_HOTEL,
                           category: int | None = 1, out: str | None = None) -> DataFrame:
    return finish(tags.hotel_tags_by_category(reviews(spark, tables_dir), hotel, category), out)


HOTEL_TAGS_BY_CATEGORY_SQL = _R + f"""
SELECT DISTINCT tags[2] AS tag FROM r WHERE hotel_name = {_q(DEFAULT_HOTEL)} AND tags[2] IS NOT NULL"""


def tag_score(spark: SparkSession, tables_dir: str, hotel: str = DEFAULT_HOTEL,
              tag: str = "Double Room", exact: bool = False, out: str | None = None) -> DataFrame:
    return finish(tags.tag_score(reviews(spark, tables_dir), hotel, tag, exact), out)


TAG_SCORE_SQL = _R + f"""
SELECT 'Double Room' AS tag, {_mean('reviewer_score')} AS avg_score, count(*) AS n_reviews FROM r
WHERE hotel_name = {_q(DEFAULT_HOTEL)} AND reviewer_score IS NOT NULL AND contains(tags_raw, 'Double Room')
HAVING count(*) > 0"""


def tag_scores_all_hotels(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(tags.tag_scores_all_hotels(reviews(spark, tables_dir)), out)


_TAG_ROWS = """, t AS (SELECT DISTINCT rid, hotel_name, reviewer_score, tag FROM (
    SELECT rid, hotel_name, reviewer_score, unnest(tags) AS tag
    FROM (SELECT row_number() OVER () AS rid, * FROM r)))
"""

TAG_SCORES_ALL_HOTELS_SQL = _R + _TAG_ROWS + f"""
SELECT hotel_name, tag, count(*) AS n_reviews, count(reviewer_score) AS n_scored,
  {_mean('reviewer_score')} AS avg_score
FROM t GROUP BY 1, 2"""


def best_hotels_per_tag(spark: SparkSession, tables_dir: str, k: int = 10, min_reviews: int = 20,
                        out: str | None = None) -> DataFrame:
    return finish(tags.best_hotels_per_tag(reviews(spark, tables_dir), k, min_reviews), out)


BEST_HOTELS_PER_TAG_SQL = _R + _TAG_ROWS + f"""
SELECT * FROM (
  SELECT tag, hotel_name, n_reviews, avg_score,
    CAST(rank() OVER (PARTITION BY tag ORDER BY avg_score DESC) AS INTEGER) AS rank
  FROM (SELECT tag, hotel_name, count(*) AS n_reviews, {_mean('reviewer_score')} AS avg_score
        FROM t WHERE reviewer_score IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20))
WHERE rank <= 10"""


def trip_party_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(tags.trip_party_scores(reviews(spark, tables_dir)), out)


TRIP_PARTY_SCORES_SQL = _R + f"""
SELECT tags[1] AS tag0, tags[2] AS tag1, count(*) AS n_reviews, {_mean('reviewer_score')} AS avg_score
FROM r GROUP BY 1, 2"""


def stay_length_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(tags.stay_length_scores(reviews(spark, tables_dir)), out)


STAY_LENGTH_SCORES_SQL = _R + f"""
SELECT nights, count(*) AS n_reviews, {_mean('reviewer_score')} AS avg_score FROM (
  SELECT TRY_CAST(regexp_extract(list_filter(tags, lambda t: regexp_full_match(t, 'Stayed [0-9]+ nights?'))[1],
                                 'Stayed ([0-9]+) night', 1) AS INTEGER) AS nights, reviewer_score FROM r)
WHERE nights > 0 GROUP BY nights"""


def mobile_share_per_hotel(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return finish(tags.mobile_share_per_hotel(reviews(spark, tables_dir)), out)


MOBILE_SHARE_PER_HOTEL_SQL = _R + """
SELECT hotel_name, count(*) AS n_reviews,
  count(*) FILTER (WHERE list_contains(tags, 'Submitted from a mobile device')) AS n_mobile,
  count(*) FILTER (WHERE list_contains(tags, 'Submitted from a mobile device')) / count(*) AS share
FROM r GROUP BY hotel_name"""


# ---------------------------------------------------------------- geography

def nearby_hotels(spark: SparkSession, tables_dir: str, k: int = 5, out: str | None = None) -> DataFrame:
    return finish(geo.nearby_hotels(reviews(spark, tables_dir), k), out)


NEARBY_HOTELS_SQL = _R + """
, p AS (SELECT DISTINCT hotel_name, hotel_address, lat, lng FROM r WHERE lat IS NOT NULL AND lng IS NOT NULL)
, d AS (SELECT a.hotel_name, a.hotel_address, a.lat, a.lng, b.hotel_name AS other_name,
          b.hotel_address AS other_address, b.lat AS other_lat, b.lng AS other_lng,
          2 * 6371.0 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2))) AS distance_km
        FROM p a JOIN p b ON NOT (a.hotel_name = b.hotel_name AND a.hotel_address = b.hotel_address
                                  AND a.lat = b.lat AND a.lng = b.lng))
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY hotel_name, hotel_address, lat, lng
                                          ORDER BY distance_km) AS INTEGER) AS rank FROM d)
WHERE rank <= 5"""


def reviewer_tag_affinity(spark: SparkSession, tables_dir: str, min_reviews: int = 100,
                          out: str | None = None) -> DataFrame:
    """Per nationality and tag: how much more often than overall the tag appears."""
    return finish(tags.reviewer_tag_affinity(reviews(spark, tables_dir), min_reviews), out)


REVIEWER_TAG_AFFINITY_SQL = _R + """
, n AS (SELECT row_number() OVER () AS rid, trim(reviewer_nationality) AS nationality, tags
        FROM r WHERE reviewer_nationality IS NOT NULL)
, t AS (SELECT DISTINCT rid, nationality, unnest(tags) AS tag FROM n)
, nat AS (SELECT nationality, count(*) AS n_nat FROM n GROUP BY 1)
, tag_all AS (SELECT tag, count(*) AS n_tag FROM t GROUP BY 1)
SELECT t.nationality, t.tag, count(*) AS n_reviews, count(*) / any_value(n_nat) AS share,
  any_value(n_tag) / (SELECT count(*) FROM n) AS overall_share,
  (count(*) / any_value(n_nat)) / (any_value(n_tag) / (SELECT count(*) FROM n)) AS lift
FROM t JOIN nat USING (nationality) JOIN tag_all USING (tag)
GROUP BY 1, 2 HAVING any_value(n_nat) >= 100"""


# ---------------------------------------------------------------- hotels compared

def adjusted_hotel_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Mean score of every hotel, corrected for how harshly its reviewers' nationalities score."""
    return finish(adjusted.adjusted_hotel_scores(reviews(spark, tables_dir)), out)


def similar_hotels(spark: SparkSession, tables_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """For each hotel the ``k`` others whose guests praise and criticise the most similar things."""
    return finish(similar.similar_hotels(reviews(spark, tables_dir), k), out)


SIMILAR_HOTELS_SQL = _R + f"""
, words AS (
  SELECT hotel_name, 'negative' AS side, unnest(string_split(lower(coalesce(negative_review, '')), ' ')) AS word FROM r
  UNION ALL SELECT hotel_name, 'positive', unnest(string_split(lower(coalesce(positive_review, '')), ' ')) FROM r)
, terms AS (SELECT hotel_name, side, word, count(*) AS n FROM words WHERE NOT list_contains({_STOP}, word) GROUP BY ALL)
, spread AS (SELECT side, word, ln((SELECT count(DISTINCT hotel_name) FROM r) / count(*)) AS weight FROM terms GROUP BY side, word)
, weighted AS (SELECT hotel_name, side, word, n * weight AS weight FROM terms JOIN spread USING (side, word) WHERE weight > 0)
, length AS (SELECT hotel_name, sqrt(sum(weight * weight)) AS length FROM weighted GROUP BY hotel_name)
, pairs AS (
  SELECT a.hotel_name, b.hotel_name AS similar_hotel, sum(a.weight * b.weight) AS product
  FROM weighted a JOIN weighted b ON a.side = b.side AND a.word = b.word AND a.hotel_name <> b.hotel_name GROUP BY ALL)
SELECT p.hotel_name, similar_hotel, product / a.length / b.length AS similarity
FROM pairs p JOIN length a ON a.hotel_name = p.hotel_name JOIN length b ON b.hotel_name = similar_hotel
QUALIFY row_number() OVER (PARTITION BY p.hotel_name ORDER BY similarity DESC, similar_hotel) <= 10"""
