"""Reading delivered raw tables and landing season CSV files."""
