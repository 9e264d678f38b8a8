"""Utilities for multi-stage jobs: scratch storage, resumable stages and tuning reports."""
