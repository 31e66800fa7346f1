"""End-to-end loads and the publication catalogue."""
