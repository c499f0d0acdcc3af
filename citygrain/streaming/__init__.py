"""Structured Streaming jobs for landed feed responses and sales deliveries.

Polls can arrive days late and must all be processed, so no job uses a watermark to drop late data.
"""
