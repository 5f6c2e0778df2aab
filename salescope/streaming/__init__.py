"""Structured Streaming versions of the counting jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query restarted
on the same folders resumes where it stopped. Results leave through ``foreachBatch``
writers that put batch ``b`` under ``batch_id=b`` with overwrite: a batch replayed
after a failure replaces its own output instead of adding to it, which makes the
outputs exactly-once.
"""
