"""Batch jobs that write to a warehouse.

Jobs of the form ``job(spark, path, warehouse=None)`` read the tables under ``path`` and write to the
warehouse at ``warehouse``, or to a new one in the shared work directory. A target table that isn't in
the warehouse yet is initialized from its Parquet extract under ``path``. Each job returns rows read back
from its published output.

Jobs with an ``inbox`` read the files in that directory without moving them, and jobs with a ``source`` read the
bank's tables from that directory or JDBC URL. Both default to the tables under ``path``.
"""
