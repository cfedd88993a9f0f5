"""Column expressions for money, wall-clock time and the JSON wire formats."""
