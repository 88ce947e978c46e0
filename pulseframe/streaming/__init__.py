"""Structured Streaming jobs over the sample topic and the rate table.

All sinks are idempotent per micro-batch (``foreachBatch`` with
insert-if-absent or batch-tagged upserts), so a batch replayed after a
failure adds nothing, and progress lives in the checkpoint location.
"""
