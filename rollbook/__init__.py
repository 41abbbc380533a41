"""Rollbook turns student and enrollment change feeds into current, joined, queryable tables."""

__version__ = "0.1.0"
