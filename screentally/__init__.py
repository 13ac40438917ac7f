"""Audience, payer and app-store analytics for a smart-TV service, on PySpark."""

__version__ = "0.1.0"
