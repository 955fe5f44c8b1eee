"""Test suite for cartweave."""
