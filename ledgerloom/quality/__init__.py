"""Data quality checks for keys, referential integrity, files and accounting identities."""
