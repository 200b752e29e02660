"""Structured Streaming jobs: posted bodies, meet sheets and the daily-load table.

Each stream applies the matching batch job to every micro-batch through
``foreachBatch``.  The batch jobs skip what the table store has already
handled and publish each change in one manifest, so together with the
stream's checkpoint a stopped job resumes without losing or repeating rows.
No watermark is used: entries about long-past days are processed like any
other.
"""
