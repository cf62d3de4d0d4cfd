"""Input sources: stored tables, topics, JSON messages and CSV exports."""
