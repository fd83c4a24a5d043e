"""Column expressions and fitted statistics shared by the operators."""
