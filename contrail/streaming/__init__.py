"""Structured Streaming jobs: feed de-duplication, the streaming status table,
windowed departure delays, and running daily totals of flight records."""
