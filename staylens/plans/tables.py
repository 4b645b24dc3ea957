"""Locating input tables and writing job results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.reviews import load_reviews, read_raw_reviews


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews of ``hotel_reviews`` (parsed on read unless stored typed)."""
    return load_reviews(spark, table_path(tables_dir, "hotel_reviews"))


def raw_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_reviews(spark, table_path(tables_dir, "hotel_reviews"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def finish(df: DataFrame, out: str | None, fmt: str = "parquet") -> DataFrame:
    """Return ``df``; when ``out`` is given, write it there first and return
    the written copy, so the caller's folder holds exactly what is returned."""
    if out is None:
        return df
    from staylens.sources.sinks import write_result
    write_result(df, out, fmt=fmt)
    return df.sparkSession.read.parquet(out) if fmt == "parquet" else df
