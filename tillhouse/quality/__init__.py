"""Data quality checks. Spark does not enforce constraints, so these jobs validate them."""
