"""Pipelines that modify stored tables: builds, merges, restatements and backfills."""
