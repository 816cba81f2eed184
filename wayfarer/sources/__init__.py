"""Readers of the trip logs and side documents, and sinks for results."""
