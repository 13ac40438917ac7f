"""Approximate metrics from bounded-size sketches, for when exact counts are not required."""
