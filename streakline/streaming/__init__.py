"""Structured Streaming jobs that keep the at-bat table and its aggregates current."""
