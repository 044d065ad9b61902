"""Output storage: scratch tables, persistent tables and CSV files."""
