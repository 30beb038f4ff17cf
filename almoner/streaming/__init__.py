"""Structured Streaming jobs that keep warehouse tables up to date.

No stream sets a watermark, because gifts can be entered a year late and late-arriving rows must still be counted.
Every write records its micro-batch id, so replaying a batch after a restart is idempotent.
"""
