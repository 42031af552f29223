"""Structured Streaming jobs that incrementally update stored tables.

Shop records can arrive months late and must still be counted, so no job uses a watermark. Results
do not depend on arrival order, batch boundaries or restarts.
"""
