"""Structured Streaming jobs.

Changes can be duplicated or arrive weeks late, and none may be dropped, so no watermark is used.
Spark's state store therefore holds only state bounded by the number of keys. State that grows
with the number of messages is stored in warehouse tables. Micro-batch merges are idempotent.
"""
