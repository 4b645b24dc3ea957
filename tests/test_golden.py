"""Six hand-made review rows through the CSV reader and every report.

All values are made up for the test; they cover the matching rules that tell
the reports apart (case, country, placeholders, coordinates, tag positions).
"""

import pytest

from staylens.operators import scores, tags, text
from staylens.plans import sentiment as nb
from staylens.sources.reviews import parse_reviews, read_reviews_csv
from staylens.sources.sinks import write_result

GOLDEN = """Hotel_Address,Additional_Number_of_Scoring,Review_Date,Average_Score,Hotel_Name,Reviewer_Nationality,Negative_Review,Review_Total_Negative_Word_Counts,Total_Number_of_Reviews,Positive_Review,Review_Total_Positive_Word_Counts,Total_Number_of_Reviews_Reviewer_Has_Given,Reviewer_Score,Tags,days_since_review,lat,lng
1 Main St London United Kingdom,10,8/3/2017,8.4,Alpha,Italy,No Negative,0,900,Great staff great view,4,10,9.0,"[' Leisure trip ', ' Couple ', ' Double Room ']",0 days,51.5,-0.1
1 Main St London United Kingdom,10,8/3/2017,8.4,Alpha,Italy, The room was small ,4,900,No Positive,0,1,5.0,"[' Business trip ', ' Solo traveler ', ' Superior Double Room ']",0 days,51.5,-0.1
1 Main St London United Kingdom,10,8/2/2017,8.4,Alpha,Spain,Small bed,2,900,Great,1,200,4.0,[' Couple '],1 day,51.5,-0.1
1 Main St London United Kingdom,10,12/31/2016,8.4,Alpha,Spain,no negative,0,900,No Positive,0,201,8.0,"[' Couple ', ' Double Room ']",215 days,51.5,-0.1
2 Rue Haute Paris France,5,7/4/2017,7.0,Beta,Italy,,0,50,NA,1,5,6.0,"[' Leisure trip ', ' Group ']",30 days,NA,NA
3 France Road Milan Italy,7,7/4/2017,9.1,Beta,France, ,0,70,"Quiet, clean",2,15,10.0,[],30 days,45.4,9.1
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "reviews.csv"
    path.write_text(GOLDEN)
    return parse_reviews(read_reviews_csv(spark, str(path))).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_counts(golden):
    assert rows(text.negative_word_counts(golden)) == [("bed", 1), ("room", 1), ("small", 2)]
    assert dict(rows(text.positive_word_counts(golden))) == {
        "clean": 1, "na": 1, "quiet,": 1, "staff": 1, "view": 1, "great": 3}


def test_recent_reviews(golden):
    assert sorted(r[0] for r in text.recent_reviews(golden, "alpha", 1).collect()) == [
        " The room was small ", "Great staff great view"]
    assert sorted(r[0] for r in text.recent_reviews(golden, "alpha", 216).collect()) == [
        " The room was small ", "Great staff great view", "No Positive", "Small bed\nGreat"]


def test_scores(golden):
    got = dict(rows(scores.score_by_nationality(golden, 2)))
    assert got == pytest.approx({"Spain": 6.0, "Italy": 20 / 3})
    got = {r[0]: (r[1], r[2]) for r in scores.score_by_experience(golden).collect()}
    assert got["0-10"] == (3, pytest.approx(20 / 3)) and got["10-20"] == (2, 9.5)
    assert got["190-200"] == (1, 4.0) and len(got) == 3
    assert [(str(d), s) for d, s in rows(scores.daily_score(golden, "ALPHA"))] == [
        ("2016-12-31", 8.0), ("2017-08-02", 4.0), ("2017-08-03", 7.0)]
    assert [(str(d), s) for d, s in rows(scores.monthly_score(golden, "Alpha"))] == [
        ("2016-12-01", 8.0), ("2017-08-01", 6.0)]


def test_tags(golden):
    assert len(rows(tags.hotel_tags(golden, "Alpha"))) == 6
    assert rows(tags.hotel_tags(golden, "alpha")) == []
    assert rows(tags.hotel_tags(golden, "Beta")) == [("Group",), ("Leisure trip",)]
    assert rows(tags.hotel_tags_by_category(golden, "Alpha", 0)) == [
        ("Business trip",), ("Couple",), ("Leisure trip",)]
    (tag, avg, n), = tags.tag_score(golden, "Alpha", "Double Room").collect()
    assert (tag, n) == ("Double Room", 3) and avg == pytest.approx(22 / 3)
    assert tags.tag_score(golden, "Alpha", "Suite").count() == 0


def test_corpus(golden):
    labels = [r[0] for r in nb.build_sentiment_corpus(golden).collect()]
    assert labels.count("Negative") == 5 and labels.count("Positive") == 4


def test_text_sink_writes_na_for_nulls(spark, golden, tmp_path):
    out = str(tmp_path / "listing")
    write_result(golden.select("hotel_name", "lat").where("hotel_address LIKE '2 %'"), out, fmt="text")
    assert [r.value for r in spark.read.text(out).collect()] == ["Beta,NA"]
