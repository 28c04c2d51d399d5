"""Exact substring deduplication across a corpus."""
