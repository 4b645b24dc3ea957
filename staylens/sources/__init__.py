"""Readers and writers: raw reviews, landed CSV lines, corpora, LIBSVM, results."""
