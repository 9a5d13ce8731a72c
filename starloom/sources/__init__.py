"""Data sources and storage: input tables, the landing zone and stored tables."""
