"""Column expressions and rule tables used by the operators."""
