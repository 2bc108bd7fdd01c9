"""Structured Streaming jobs that incrementally update stored tables as feed data arrives.

Snapshots can arrive any number of days late and must still be counted, so no watermark may drop
them. Spark's state store therefore holds only state that does not grow with feed volume. Larger
state is kept in date-partitioned tables, and each micro-batch reads and writes only the partitions
it affects.
"""
