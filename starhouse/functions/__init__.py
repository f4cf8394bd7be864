"""Column expressions and key assignment shared by the operators and plans."""
