"""Column expressions: text, times, list parsing and scoring."""
