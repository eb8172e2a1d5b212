"""Structured Streaming jobs: pricing arriving requests into the trip
store, and keeping the route summary current from the trip table."""
