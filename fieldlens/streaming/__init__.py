"""Structured Streaming versions of three jobs: daily case counts with a
lateness allowance, the surveillance panel upserted by key, and rolling
monitoring KPIs with per-series state."""
