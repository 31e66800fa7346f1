"""Intermediate tables in the folder that all executors share."""

from vitrine.staging import Stage

__all__ = ["Stage"]
