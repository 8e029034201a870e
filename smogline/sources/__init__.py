"""Readers, writers and fetchers at the edges of the jobs."""
