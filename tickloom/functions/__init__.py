"""Column expressions. Each takes column names or SQL snippets and works in batch and streaming."""
