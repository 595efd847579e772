"""Input readers for CSV deliveries, Parquet tables and relational databases."""
