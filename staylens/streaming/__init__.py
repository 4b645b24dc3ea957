"""Structured Streaming jobs over landing folders.

A landing folder receives files of review-feed lines (``file_name, line_no,
line, landed_at``), of guest texts, or of labelled corpus lines. Every job
keeps its progress in a checkpoint under its state folder and writes each
micro-batch so that replaying it after a stop replaces, never repeats, its
output.
"""
