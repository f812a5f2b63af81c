"""Financial figures, ratios, trends and sector comparisons."""
