"""Operators that turn a document corpus into language-model training data.

Each module holds one operator (a function from DataFrames to DataFrames) and a job
``name_job(spark, tables_dir)`` that applies it to the ``documents`` or ``conversations``
table.  Nothing outside this package imports it.
"""
