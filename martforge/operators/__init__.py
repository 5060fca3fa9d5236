"""Composite operators that Spark does not offer as a single call."""
