"""Structured Streaming jobs that update stored tables incrementally.

Late data is never dropped, so no job sets a watermark. Per-order aggregates are kept in Spark's
state store, where a batch's cost depends only on the orders it contains. Jobs that deduplicate use
a table lookup instead: unlike a streaming ``dropDuplicates``, this collapses large numbers of
duplicates before the shuffle.
"""
