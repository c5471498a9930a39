"""Column expressions used inside the operators and jobs."""
