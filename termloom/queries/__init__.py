"""Predefined queries over a folder of input tables.

Each takes ``(spark, tables)``, where ``tables`` contains one ``NAME.parquet`` per table in
``sources.tables.SCHEMAS``, and returns a DataFrame. A query that runs a job writes the job's output
to a new folder under ``spark.checkpoint.dir`` and reads the result back from there.

Queries that can be expressed in SQL are paired with an equivalent DuckDB reference query. The tests
compare the two results.
"""
