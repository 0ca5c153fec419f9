"""Input table readers and shared storage for intermediate and persisted results."""
