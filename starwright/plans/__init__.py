"""Predefined jobs with the signature ``job(spark, folder) -> DataFrame``, one per query on a shop extract.

Each job configures the library for the extract described in ``settings``. Jobs that write tables
publish them to scratch storage and return the data read back from there. Each ``*_sql`` module defines
the equivalent DuckDB queries, and the tests compare the results of the two implementations.
"""
