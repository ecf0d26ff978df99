"""Structured Streaming jobs that incrementally update stored tables. Each can be stopped and restarted.

Events may arrive days late and must not be dropped, so no job sets a watermark. Without one, Spark never
evicts state, so the state store is used only for aggregates that grow with time rather than event volume.
State that grows with event volume is stored in date-partitioned Parquet. Each micro-batch reads only the
affected partitions, and shuffles only the existing rows that match its keys.
"""
