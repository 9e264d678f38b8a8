"""Marketplace listings as nested product documents, with reports and keyword search."""
