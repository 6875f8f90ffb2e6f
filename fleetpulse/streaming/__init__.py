"""Structured Streaming jobs that keep a store up to date as rows arrive.

Polls can arrive days late and must not be dropped, so a watermark cannot be used to bound the
state of a streaming aggregation. State is persisted in the store's tables instead: each micro-batch
runs the same incremental steps as the batch jobs and commits once. Every step is idempotent, so
replaying a batch after a restart has no effect.
"""
