"""Predefined pipelines that run over a folder of recorded tables.

Each plan is a function that takes ``(spark, folder)`` and returns a DataFrame. Plans that write
output use a new working directory. A ``*_SQL`` constant next to a plan is its DuckDB SQL equivalent.
"""
