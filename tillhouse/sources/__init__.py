"""Data sources and sinks: files, stored tables, the catalog and databases."""
