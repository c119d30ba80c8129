"""Reports: read-only functions that take ``(spark, source)`` and return a DataFrame.

Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
