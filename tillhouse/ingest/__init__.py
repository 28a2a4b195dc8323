"""Validate, parse and load tab-separated files into the raw layer."""
