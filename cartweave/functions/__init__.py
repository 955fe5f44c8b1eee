"""Reusable column expressions for business rules. All run natively in the JVM (no Python UDFs)."""
