"""File format benchmarks, recommendations and migration to Parquet."""
