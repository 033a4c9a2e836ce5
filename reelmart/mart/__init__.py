"""The rental data model: raw sources, staging, dimensions, facts and data quality checks."""
