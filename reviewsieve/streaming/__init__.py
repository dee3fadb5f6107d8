"""Structured Streaming jobs that process a feed's files incrementally.

Each job processes the files that have arrived since its last run and then stops; run it on a schedule or in a loop.
The checkpoint is stored alongside the output, so a run after a crash resumes without losing or duplicating rows.
Reviews can be edited at any time, so no job uses a watermark and late rows are never dropped.
"""
