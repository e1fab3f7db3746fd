"""Streaming jobs that keep the warehouse up to date.

Points are corrected weeks after their match, so no stream has a watermark or drops a late
record. Results do not depend on arrival order, batch boundaries or restarts.
"""
