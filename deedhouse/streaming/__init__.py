"""Structured Streaming jobs that keep warehouse tables up to date.

None of them sets a watermark. Backfills deliver the newest years first and pages are stored days late, so any
lateness threshold would silently drop valid rows.
"""
