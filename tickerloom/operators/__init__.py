"""Reusable DataFrame transformations for staging, indicators, marts, rankings and pairs."""
