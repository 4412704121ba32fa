"""Structured Streaming jobs.

Each job expects its input in arrival order and produces the same result regardless of
micro-batch boundaries or restarts.
"""
