"""Batch jobs over the bank's tables.

Each job is a function ``(spark, data_dir, **parameters)`` that returns its result as a DataFrame.
Jobs that write tables take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Jobs that can be expressed in plain SQL have a DuckDB reference query in ``sql/<job>.sql``, and the
tests compare the two results.
"""
