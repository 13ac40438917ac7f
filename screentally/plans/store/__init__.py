"""App store analytics: exposure, usage, browsing and the daily game report."""
