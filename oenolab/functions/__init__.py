"""Column expressions: grade rules, number parsing, repeatable hashing."""
