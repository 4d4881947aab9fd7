"""Readers and writers for feeds, topics, archives and the minute-metric store."""
