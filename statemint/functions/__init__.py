"""Column expressions of the statement jobs."""
