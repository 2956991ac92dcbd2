"""Predefined queries. Each takes a session and a folder of Parquet tables, and returns a DataFrame.

Queries that write output use a new shared folder that exists for the lifetime of the application;
call the job directly to choose the output path. Where a result can be expressed in SQL, a DuckDB
reference query is defined alongside, written independently of the plan, and the tests compare the
two.
"""
