"""logwarden: security-log analytics on Spark.

Raw lines from SSH/sudo, web servers, file-integrity monitors, firewalls,
host-IDS managers, Windows event forwarders and generic syslog are parsed into
one typed event table, attributed to monitored hosts, run through technique-
mapped detection rules and summarised for analysts. Every job is a DataFrame
plan: built-in column expressions, joins, aggregates and windows, so that
Catalyst prunes, pushes down and codegens it, and the same rules run on batch
tables and on Structured Streaming.
"""

__version__ = "0.1.0"
