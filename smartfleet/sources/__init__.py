"""Readers of the stored tables and incoming files, and writers of every output format."""
