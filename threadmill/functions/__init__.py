"""Column expressions and lightweight parsers that run on Arrow batches."""
