"""Column expressions shared by the operators: markup parsing, number parsing,
key/value splitting and rank ordering."""
