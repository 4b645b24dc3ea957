"""Table-level jobs and the sentiment model.

Each job takes a SparkSession and the folder holding the input tables
(``<name>.parquet``), runs one report with its documented defaults and
returns the result DataFrame lazily; given ``out`` it also writes the result
there.
"""
