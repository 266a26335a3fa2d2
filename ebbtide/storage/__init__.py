"""Storage for results, intermediate tables and job state."""
