"""Whole runs: typed loading, the full refresh, monthly invoice export and batch application."""
