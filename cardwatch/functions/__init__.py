"""Shared Spark expressions. All run in the JVM and are independent of the session time zone and ANSI mode.

Helpers that return ``str`` build Spark SQL for use in ``where``, ``selectExpr`` and window clauses.
"""
