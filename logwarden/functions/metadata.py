"""Typed access to the JSON ``metadata`` column of the event table.

The store keeps per-source details as one flat JSON object per event. Parsing
goes through ``from_json`` with a fixed schema: Catalyst prunes that schema to
the fields a plan uses, so a rule reading ``path`` parses only ``path``.
Numbers may be stored as numbers or as numeric text; leaves are read as text
and converted with ``try_cast`` (non-numeric text gives null, never an error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

MITRE_TYPE = T.StructType([
    T.StructField("id", T.ArrayType(_S)),
    T.StructField("tactic", T.ArrayType(_S)),
    T.StructField("technique", T.ArrayType(_S)),
])

# Union of the keys written by every source (see operators.parse for writers).
METADATA_TEXT_KEYS = (
    # web
    "method", "path", "status_code", "referrer", "user_agent",
    # file integrity (text or host-IDS)
    "file_path", "action", "hash_before", "hash_after",
    # firewall
    "sn", "fw", "msg", "dst_ip", "dst_port", "dst_zone", "dst_hostname", "proto", "note", "pri",
    # host-IDS
    "rule_id", "rule_level", "rule_description", "full_log",
    "wazuh_agent_id", "wazuh_agent_name", "wazuh_agent_ip",
    # windows
    "event_id", "channel", "message", "logon_type", "workstation_name",
    "service_name", "image_path", "task_name", "subject_user_name",
    # syslog path
    "sender_ip",
)

METADATA_SCHEMA = T.StructType(
    [T.StructField(k, _S) for k in METADATA_TEXT_KEYS]
    + [T.StructField("rule_groups", T.ArrayType(_S)), T.StructField("mitre", MITRE_TYPE)]
)

INT_KEYS = ("status_code", "dst_port", "rule_level", "event_id")


def parse_metadata(col: Column) -> Column:
    """Struct of all metadata keys; a non-object text gives all-null fields."""
    return F.from_json(col, METADATA_SCHEMA)


def as_int(col: Column) -> Column:
    """Integer from a number or numeric text; anything else is null."""
    return col.try_cast("int")
