"""Preparation of text corpora for training language models: each module is one operator.

Operators take DataFrames and return DataFrames; next to each stands a job of
``(spark, tables_dir)`` that applies it to a stored table.
"""
