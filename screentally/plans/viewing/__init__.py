"""Viewing analytics: plays, cohort engagement, activity and sessions."""
