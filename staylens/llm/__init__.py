"""Operators that prepare text for language-model training: quality scoring,
deduplication of documents, passages and lines, decontamination, tokenizing,
page text extraction, language identification, archive audits and vector search.

``jobs`` holds the table-level jobs; the other modules take DataFrames.
"""
