"""Metered taxi trips: cleaning, demand, locations and fares."""
