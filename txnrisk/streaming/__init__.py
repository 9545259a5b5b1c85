"""Structured Streaming jobs that incrementally update tables.

No job sets a watermark, because fraud data can arrive weeks late and must never be dropped. Per-transaction state
lives in Spark's state store and is looked up by key, so a micro-batch shuffles only its own rows and the recent rows
of the same customers. Every micro-batch is idempotent, so a job can be stopped and restarted at any time.
"""
