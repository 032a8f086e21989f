"""Structured Streaming versions of the daily jobs.

Each stream reads newly landed files once (a file source with a checkpoint),
and applies every micro-batch with ``foreachBatch``. Work written by a batch is
keyed by its batch id or replaces whole state buckets, so a retried batch
leaves the same result, and a stopped stream resumes where its checkpoint ends.
"""
