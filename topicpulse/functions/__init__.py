"""Column expressions and small dimension builders shared by all jobs."""
