"""Column expressions: parsing, seeded randomness and vector arithmetic."""
