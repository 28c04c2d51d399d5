"""The two-tower rating model: tables, forward pass and persistence."""
