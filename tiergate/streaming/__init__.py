"""Structured Streaming jobs for loads, models and data quality checks.

No job uses a watermark, because data can arrive weeks late and must not be dropped. Results do not
depend on arrival order, batch boundaries or restarts.
"""
