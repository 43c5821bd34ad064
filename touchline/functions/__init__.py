"""Column expressions and Arrow helpers shared by operators and models."""
