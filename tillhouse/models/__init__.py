"""Staging, mart and analytics models, and how each is published."""
