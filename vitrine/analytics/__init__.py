"""Derived tables computed from the raw sources."""
