"""Entity resolution and fuzzy matching for company names and account labels."""
