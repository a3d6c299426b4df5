"""Structured Streaming jobs that update tables incrementally as files arrive.

Where a job's final result can be expressed in plain SQL, ``sql/<job>.sql`` provides a DuckDB
reference query that the tests compare against.
"""
