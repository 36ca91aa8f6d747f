"""Read-only data quality checks on the warehouse and its sources."""
