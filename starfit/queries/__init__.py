"""Predefined queries over a folder of Parquet tables; see ``starfit.sources.tables.Tables``.

Each query takes ``(spark, folder)`` and returns a DataFrame. Unless documented otherwise, ratings
with nulls are excluded and duplicate rows are retained. Queries that persist data write to a new
subfolder of ``spark.checkpoint.dir``; ``starfit.plans`` and ``starfit.streaming`` provide the same
jobs with configurable output folders.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
