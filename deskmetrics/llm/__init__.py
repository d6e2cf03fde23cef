"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, plus
a job ``(spark, tables_dir)`` that applies it to the tables of a folder.
"""
