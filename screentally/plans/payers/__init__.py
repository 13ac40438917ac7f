"""Subscriber analytics: daily metrics, lifecycle and lifetime value."""
