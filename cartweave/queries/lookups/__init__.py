"""Simple lookup queries for common support and merchandising requests."""
