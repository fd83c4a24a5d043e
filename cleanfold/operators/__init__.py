"""Table operators: each takes a DataFrame and returns a DataFrame (or small fitted values)."""
