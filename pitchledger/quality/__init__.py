"""Data quality reports on missing data, duplicates and silently introduced nulls."""
