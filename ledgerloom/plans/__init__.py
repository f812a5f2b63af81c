"""Plans that write to the warehouse: loads, merges and repairs."""
