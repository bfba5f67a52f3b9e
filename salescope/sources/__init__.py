"""Readers and writers: raw exports, the clean-lines table, CSV reports."""
