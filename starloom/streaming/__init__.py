"""Structured Streaming jobs. Each job resumes from its checkpoint without losing or duplicating rows."""
