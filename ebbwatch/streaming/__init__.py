"""Structured Streaming jobs that keep stored tables up to date.

No job uses a watermark, so late data is always included and duplicates are detected no matter how
late they arrive. Results are independent of arrival order and micro-batch boundaries.
"""
