"""Whole jobs: the report, the user-agent export and batch merges."""
