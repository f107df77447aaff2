"""Streaming jobs that keep warehouse tables up to date.

Rows may be duplicated or arrive months late. Most jobs must still count them exactly once, so they persist their
state in tables. The jobs in `weeks`, `bursts` and `retries` act as event time advances, so they use Spark
state with a watermark. Every micro-batch is idempotent, which makes restarts safe.
"""
