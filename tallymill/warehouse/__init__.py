"""The sales warehouse: staging, dimensions, facts and daily summaries."""
