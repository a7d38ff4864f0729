"""Column expressions for text, UTC timestamps, exact means and JSON parsing."""
