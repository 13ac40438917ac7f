"""Scoring and forecasting models, each trained only on data available as of its cutoff date."""
