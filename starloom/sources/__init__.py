"""Readers and writers for input tables, raw review files, ID dictionaries and versioned outputs."""
