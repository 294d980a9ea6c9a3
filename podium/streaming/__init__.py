"""Structured Streaming versions of the counting and ingest jobs.

Counting streams keep their running totals in Spark's state store: repeated
award ids and member rows are dropped by ``dropDuplicates`` keyed by the id
(so the state is spread over all partitions), and the counters are streaming
aggregates in update mode.  Every micro-batch's changed rows go to a folder of
their own in the result table, written by ``foreachBatch``; progress lives in the
query's checkpoint, and writing a batch again changes nothing, so a restarted
query neither skips nor repeats input.
"""
