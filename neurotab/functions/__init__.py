"""Column expressions and array utilities shared by the operators."""
