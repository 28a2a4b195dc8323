"""Domain-independent distributed operators that Spark does not provide."""
