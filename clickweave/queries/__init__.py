"""Predefined analyses with default settings, each a function taking ``(spark, data_dir)``.

Where a result can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the
equivalent DuckDB query, and the tests verify that both return the same rows.
"""
