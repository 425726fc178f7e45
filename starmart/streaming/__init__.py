"""Structured Streaming jobs that update the warehouse incrementally as files arrive.

On restart, Spark replays the unfinished micro-batch with the same rows and batch ID, so every job
here writes its batches idempotently. Each stream's checkpoint is stored under the warehouse root
and must stay in sync with its tables: keep or delete them together.
"""
