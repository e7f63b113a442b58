"""Structured Streaming jobs over the event table and syslog packets."""
