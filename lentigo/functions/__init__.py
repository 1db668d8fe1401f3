"""Column expressions for arithmetic, random number generation, column naming and derived features."""
