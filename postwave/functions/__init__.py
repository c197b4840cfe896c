"""Column-level building blocks (JSON validity, whitespace, time parsing)."""
