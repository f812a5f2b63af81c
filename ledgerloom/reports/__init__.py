"""Reporting and lookup queries over the warehouse."""
