"""Readers for the event store, shipped lines, syslog packets and dimensions."""
