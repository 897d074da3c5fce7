"""Preparing text corpora for language-model training, as Spark jobs.

Filters (quality rules, toxicity, URL models, quality votes), near-duplicate
grouping, benchmark decontamination, secret scans, chat formatting, token packing
and token record files. Every operator takes and returns DataFrames; ``jobs``
applies them to the tables of one folder.
"""
