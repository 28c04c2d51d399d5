"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To choose the output directory,
call the underlying job in ``starloom.plans`` or ``starloom.streaming``.

The ``*_SQL`` constants next to the queries hold the equivalent DuckDB SQL. The tests compare the two results.
"""
