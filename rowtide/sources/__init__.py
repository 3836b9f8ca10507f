"""Data sources: snapshots, live databases, raw envelope text and key/value lines."""
