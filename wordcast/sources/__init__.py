"""Readers of the delivered tables and of stage tables."""
