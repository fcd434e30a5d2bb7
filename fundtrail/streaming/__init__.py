"""Structured Streaming jobs that keep output tables up to date.

Reports can arrive months or years late and no row may be dropped, so these jobs use no watermarks. Each job checkpoints
under its output folder and batch writes are idempotent, so restarts cause no data loss or duplicates.
"""
