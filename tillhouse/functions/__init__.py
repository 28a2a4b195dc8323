"""Column expressions for parsing file cells and records, plus money and calendar helpers."""
