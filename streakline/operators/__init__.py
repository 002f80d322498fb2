"""Reusable DataFrame operators: trailing state, exact medians, islands, stored-table refresh."""
