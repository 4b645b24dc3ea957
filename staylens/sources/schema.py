"""Declared schemas of the review data. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 raw review fields in file order, as column names of the stored table.
RAW_COLUMNS = [
    "hotel_address", "additional_number_of_scoring", "review_date", "average_score",
    "hotel_name", "reviewer_nationality", "negative_review",
    "review_total_negative_word_counts", "total_number_of_reviews", "positive_review",
    "review_total_positive_word_counts", "total_number_of_reviews_reviewer_has_given",
    "reviewer_score", "tags", "days_since_review", "lat", "lng",
]

# The header line of a landed review CSV file: the same 17 fields with their
# original capitals, comma separated.
CSV_HEADER_NAMES = [
    "Hotel_Address", "Additional_Number_of_Scoring", "Review_Date", "Average_Score",
    "Hotel_Name", "Reviewer_Nationality", "Negative_Review",
    "Review_Total_Negative_Word_Counts", "Total_Number_of_Reviews", "Positive_Review",
    "Review_Total_Positive_Word_Counts", "Total_Number_of_Reviews_Reviewer_Has_Given",
    "Reviewer_Score", "Tags", "days_since_review", "lat", "lng",
]
CSV_HEADER = ",".join(CSV_HEADER_NAMES)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

TYPED_SCHEMA = T.StructType([
    T.StructField("hotel_address", T.StringType()),
    T.StructField("additional_number_of_scoring", T.IntegerType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("average_score", T.DoubleType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("reviewer_nationality", T.StringType()),
    T.StructField("negative_review", T.StringType()),
    T.StructField("negative_word_count", T.IntegerType()),
    T.StructField("total_number_of_reviews", T.IntegerType()),
    T.StructField("positive_review", T.StringType()),
    T.StructField("positive_word_count", T.IntegerType()),
    T.StructField("reviewer_review_count", T.IntegerType()),
    T.StructField("reviewer_score", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("tags_raw", T.StringType()),
    T.StructField("days_since_review", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
])
TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
])
