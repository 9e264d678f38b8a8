"""Application log analysis: ingestion, log level reports and multi-line error extraction."""
