"""Structured Streaming jobs that incrementally update stored results.

Results are independent of micro-batch boundaries and arrival order. Late data is never dropped, so no job uses a
watermark.
"""
