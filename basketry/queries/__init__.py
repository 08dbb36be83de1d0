"""Predefined reports over a warehouse directory. Each is a function of ``(spark, sf_dir)`` that returns a DataFrame.

Sets are formatted in ascending order, separated by spaces. Intermediate output is written to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
