"""Structured Streaming jobs that keep results current as snapshot rows and CSV lines land."""
