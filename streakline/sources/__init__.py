"""Readers of the raw sources: the feed, leaderboards, JSON documents, web pages, slate files."""

from streakline.sources.tables import derived_table, read_raw

__all__ = ["derived_table", "read_raw"]
