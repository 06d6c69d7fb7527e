"""Column expressions: derived trip metrics, keys, validity rules, parsing."""
