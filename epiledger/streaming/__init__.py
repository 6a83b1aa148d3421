"""Streaming jobs that update tables as files arrive.

Each function takes a stream and a warehouse and returns a :class:`~.job.StreamJob`. Spark replays
a micro-batch after a failure, so all writes are idempotent. No job uses a watermark: publishers
can revise data of any age, so late rows must never be dropped.
"""
