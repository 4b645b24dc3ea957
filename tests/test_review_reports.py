"""Each review report against its reference SQL run in DuckDB."""

import os

import pytest

from staylens.plans import review_reports as rr
from tests.compare import duck, rows_equal

PAIRS = [
    (rr.parse_reviews, rr.PARSE_REVIEWS_REFERENCE_SQL),
    (rr.negative_word_counts, rr.NEGATIVE_WORD_COUNTS_SQL),
    (rr.positive_word_counts, rr.POSITIVE_WORD_COUNTS_SQL),
    (rr.recent_reviews, rr.RECENT_REVIEWS_SQL),
    (rr.negative_words_by_nationality, rr.NEGATIVE_WORDS_BY_NATIONALITY_SQL),
    (rr.top_complaints_per_hotel, rr.TOP_COMPLAINTS_PER_HOTEL_SQL),
    (rr.word_score_impact, rr.WORD_SCORE_IMPACT_SQL),
    (rr.word_count_check, rr.WORD_COUNT_CHECK_SQL),
    (rr.hotels_in_country, rr.HOTELS_IN_COUNTRY_SQL),
    (rr.hotel_scores_in_country, rr.HOTEL_SCORES_IN_COUNTRY_SQL),
    (rr.positive_review_counts, rr.POSITIVE_REVIEW_COUNTS_SQL),
    (rr.negative_review_counts, rr.NEGATIVE_REVIEW_COUNTS_SQL),
    (rr.likes_dislikes, rr.LIKES_DISLIKES_SQL),
    (rr.hotels_by_min_score, rr.HOTELS_BY_MIN_SCORE_SQL),
    (rr.hotels_by_min_reviews, rr.HOTELS_BY_MIN_REVIEWS_SQL),
    (rr.search_hotels, rr.SEARCH_HOTELS_SQL),
    (rr.search_hotels_with_tag, rr.SEARCH_HOTELS_WITH_TAG_SQL),
    (rr.hotel_listings, rr.HOTEL_LISTINGS_SQL),
    (rr.listed_vs_observed_score, rr.LISTED_VS_OBSERVED_SCORE_SQL),
    (rr.hotel_league_table, rr.HOTEL_LEAGUE_TABLE_SQL),
    (rr.hotels_per_country, rr.HOTELS_PER_COUNTRY_SQL),
    (rr.hotel_map_cells, rr.HOTEL_MAP_CELLS_SQL),
    (rr.score_by_nationality, rr.SCORE_BY_NATIONALITY_SQL),
    (rr.score_by_experience, rr.SCORE_BY_EXPERIENCE_SQL),
    (rr.daily_score, rr.DAILY_SCORE_SQL),
    (rr.monthly_score, rr.MONTHLY_SCORE_SQL),
    (rr.monthly_score_all_hotels, rr.MONTHLY_SCORE_ALL_HOTELS_SQL),
    (rr.review_volume_rollup, rr.REVIEW_VOLUME_ROLLUP_SQL),
    (rr.score_moving_average, rr.SCORE_MOVING_AVERAGE_SQL),
    (rr.nationality_score_gap, rr.NATIONALITY_SCORE_GAP_SQL),
    (rr.score_by_nationality_and_country, rr.SCORE_BY_NATIONALITY_AND_COUNTRY_SQL),
    (rr.hotel_tags, rr.HOTEL_TAGS_SQL),
    (rr.hotel_tags_by_category, rr.HOTEL_TAGS_BY_CATEGORY_SQL),
    (rr.tag_score, rr.TAG_SCORE_SQL),
    (rr.tag_scores_all_hotels, rr.TAG_SCORES_ALL_HOTELS_SQL),
    (rr.best_hotels_per_tag, rr.BEST_HOTELS_PER_TAG_SQL),
    (rr.trip_party_scores, rr.TRIP_PARTY_SCORES_SQL),
    (rr.stay_length_scores, rr.STAY_LENGTH_SCORES_SQL),
    (rr.mobile_share_per_hotel, rr.MOBILE_SHARE_PER_HOTEL_SQL),
    (rr.nearby_hotels, rr.NEARBY_HOTELS_SQL),
    (rr.hotel_score_trend, rr.HOTEL_SCORE_TREND_SQL),
    (rr.reviewer_tag_affinity, rr.REVIEWER_TAG_AFFINITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(spark, job, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, tables).collect()
    want = duck(tables).sql(sql).fetchall()
    ok, why = rows_equal([tuple(r) for r in got], want)
    assert ok, why
    assert len(got) > 0 or job is rr.tag_score
