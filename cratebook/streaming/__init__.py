"""Streaming queries that incrementally update stored tables.

Records can arrive months late and must never be dropped, so no query sets a watermark.
Each query stores its checkpoint next to its table. When restarted with the same output directory,
it resumes without losing or duplicating rows.
"""
