"""Structured Streaming versions of the warehouse jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Transactions can arrive
weeks late or be delivered twice, so no job uses a watermark: late rows are never dropped, transactions are
deduplicated by ``trans_id``, and results are independent of micro-batch boundaries. A job restarted with the
same output resumes where it left off.
"""
