"""Predefined queries. Each takes a session and a Parquet extract folder, and returns a DataFrame.

Queries that run a job do so in scratch space and return the job's stored output. Each module has a
companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
