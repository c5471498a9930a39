"""Structured Streaming jobs: windowed counts with watermarks, stateful
running totals and count triggers, keyed upserts, and file sinks.

Every job takes a checkpoint folder, so a stopped job resumes where it left
off without losing or repeating rows.
"""
