"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, so late data is never dropped. Results are independent of arrival order
and batch size, and processing is exactly-once across restarts.
"""
