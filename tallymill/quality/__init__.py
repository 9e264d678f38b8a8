"""Data quality checks for any table: expectations, quality gate metrics and key integrity."""
