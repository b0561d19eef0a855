"""Structured Streaming jobs that update tables incrementally.

Source rows can arrive days late, so the streams use no watermarks and never drop late data.
Time-based state is stored in day-partitioned tables, and each micro-batch reads only the partitions
near its own event times. State that is looked up by key alone is kept in Spark's state store.
"""
