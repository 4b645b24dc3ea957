"""The command-line launcher resolves jobs and converts arguments."""

import pytest

from staylens.__main__ import find_job, main, parse_value
from staylens.plans import review_reports


def test_values_are_converted():
    assert parse_value("300") == 300 and parse_value("8.5") == 8.5
    assert parse_value("none") is None and parse_value("True") is True
    assert parse_value("Hotel Name") == "Hotel Name"


def test_jobs_are_found():
    assert find_job("search_hotels") is review_reports.search_hotels
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_launcher_writes_a_job_result(spark, sf_dir, tmp_out):
    out = f"{tmp_out}/nationality"
    main(["score_by_nationality", "--tables", sf_dir, "--out", out, "min_reviews=300"])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.avg_score is not None for r in rows)


def test_jobs_without_an_output_folder_of_their_own_are_written(spark, sf_dir, tmp_out):
    main(["validate_reviews", "--tables", sf_dir, "--out", f"{tmp_out}/bad", "--format", "csv"])
    assert spark.read.csv(f"{tmp_out}/bad", header=True).count() > 0
