"""Column expressions shared by the operators: timestamps, amounts, exact sums and text lines."""
