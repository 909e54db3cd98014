"""Structured Streaming jobs that incrementally update stored tables.

Market data can be duplicated, out of order and arbitrarily late, and none of it may be dropped, so no job uses a
watermark. The book, candle and depth sampling jobs are stateful aggregations; Spark's state store holds one row on
disk per result row. The other jobs need more history than that, and look it up in stored tables. In both cases, each
micro-batch is committed in a single transaction.

Every ``start_*`` function returns the running query. Without ``trigger_seconds``, the query processes all available
data and stops. When restarted on the same store, it resumes from its checkpoint.
"""
