"""The study's jobs and reports.

Each function taking ``(spark, folder)`` runs one query against the delivery in ``folder``. Modules ending in
``_sql`` define the equivalent DuckDB SQL queries, and the tests compare the results.
"""
