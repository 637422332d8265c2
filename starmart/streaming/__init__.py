"""Structured Streaming versions of the loads, fact tables and monitors."""
