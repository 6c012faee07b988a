"""Structured Streaming jobs that incrementally update outputs as shards, archives and sales outcomes arrive.

Each job stores its outputs and checkpoint in one directory. When restarted on that directory, it resumes from the
checkpoint without losing or duplicating rows. No job uses a watermark, because late data must never be dropped.
"""
