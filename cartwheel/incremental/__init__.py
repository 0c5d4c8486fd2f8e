"""Incremental table updates from batches of changes, and queries over the change log.

Every ``apply`` takes a batch label and is idempotent. A table skips labels it has already applied
and reads its inputs as they were before that batch, so an interrupted batch can be safely retried.
"""
