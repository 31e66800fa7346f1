"""Landing rows in published targets."""

from vitrine.sinks.targets import Target

__all__ = ["Target"]
