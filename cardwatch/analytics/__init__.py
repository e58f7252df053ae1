"""Fraud analytics queries over the warehouse.

Each is a function ``analysis(spark, path)`` that returns a DataFrame. ``path`` is a warehouse or a directory of
Parquet extracts. Unless a docstring says otherwise, transactions loaded more than once are deduplicated.
"""
