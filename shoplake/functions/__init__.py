"""Column expressions: lenient parsing of extract text and click payloads."""
