"""Operators for large text corpora: de-duplication, filtering, archives, mixing.

Each module holds one operator with a general interface over DataFrames and a
``*_job(spark, folder)`` function that applies it to a stored corpus.
"""
