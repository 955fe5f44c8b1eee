"""Tests comparing the skew-safe relational operators with brute-force implementations."""
