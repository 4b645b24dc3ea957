"""staylens: hotel-review analytics on Apache Spark.

The library turns a scraped hotel-review table into typed rows and answers
questions about hotels, reviewers, tags, words and scores with DataFrame
plans that Catalyst can optimise. It also trains, evaluates, saves and
applies a multinomial naive Bayes sentiment model, and ingests landing
review files as a stream.

Layout:
    sources/    readers and writers: raw reviews, landed CSV lines, corpora, LIBSVM
    functions/  column expressions shared by the operators
    operators/  the review analytics, DataFrame in, DataFrame out
    plans/      sentiment model and the table-level jobs
    streaming/  Structured Streaming ingestion and running aggregates
"""

__version__ = "0.1.0"
