"""Composed batch jobs: landing, loading, refreshing and serving marts."""
