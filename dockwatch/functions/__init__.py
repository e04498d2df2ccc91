"""Column expressions shared by the operators: JSON parsing, time keys, strict casts."""
