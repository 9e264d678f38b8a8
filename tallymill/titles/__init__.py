"""Cleaning, profiling, quality scoring and acceptance checks for the movie and TV catalogue."""
