"""Cleaning, reports, rankings and a star schema for mail-order retail order lines."""
