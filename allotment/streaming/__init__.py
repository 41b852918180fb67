"""Structured Streaming jobs: weekly planning totals, commit summary, order intake, tier demand."""
