"""Predefined queries over a snapshot folder, each a function of ``(spark, folder)``.

Queries that can be expressed in plain SQL have an equivalent ``*_SQL`` constant, written in the
DuckDB dialect against views named after the snapshot's tables. The tests compare the two results.
"""
