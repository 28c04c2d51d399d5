"""Near-duplicate document detection using sketches of word shingles."""
