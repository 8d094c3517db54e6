"""Operators that prepare text corpora for training language models.

Each module holds one operator: functions on DataFrames with an id and a text
column, and a thin ``(spark, input_dir)`` query that applies it to a whole table.
The package sends itself to the Python workers; they need only its
third-party libraries.
"""
