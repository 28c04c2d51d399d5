"""End-to-end jobs that read input tables or directories and write outputs."""
