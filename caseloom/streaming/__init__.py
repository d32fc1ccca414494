"""Structured Streaming jobs.

Changes can be duplicated and arrive arbitrarily late or out of order, so no job sets a watermark or drops
late data. Every job produces the same final result regardless of micro-batch boundaries or restarts.
"""
