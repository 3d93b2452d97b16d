"""End-to-end jobs: each reads the stored tables and returns its result as a DataFrame."""
