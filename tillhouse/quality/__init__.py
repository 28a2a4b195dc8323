"""Data quality tests and audits that show how invalid keys and sales lines affect reported metrics."""
