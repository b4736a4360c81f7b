"""Column expressions and per-page helpers used for extraction."""
