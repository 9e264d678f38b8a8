"""Daily pipeline for web and mail-order sales: ingestion, quality gate, profiles and insights."""
