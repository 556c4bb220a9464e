"""Preparing text corpora for model training.

Language identification, quality scoring, near-duplicate and repeated-passage
removal, secret scans, source mixing, tokenization, vector search and web
archives, each as a function over DataFrames.
"""
