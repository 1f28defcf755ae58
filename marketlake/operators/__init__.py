"""Reusable DataFrame operators that Spark does not offer directly."""
