"""Composed jobs: ingestion, presentation, quality checks and analytics."""
