"""Spark jobs, organized into one package per subject area.

Each package's modules transform DataFrames and take dates and thresholds as arguments. Its
``queries`` module runs them on a dataset directory, as functions of ``(spark, data_dir)``. Its
``sql`` module defines equivalent DuckDB SQL queries, which the tests use as a reference.
"""
