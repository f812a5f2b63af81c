"""Cleaning, profiling and history tracking for filing rows upstream of the warehouse."""
