"""Batch analytics on readings, statistics and alerts, implemented as DataFrame transformations."""
