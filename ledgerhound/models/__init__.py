"""Models that rank transfers and accounts for review."""
