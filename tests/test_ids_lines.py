"""Which host-IDS lines parse, and which of them count as file changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logwarden.operators import parse as G
from logwarden.functions.text import strip_line

# Made-up alert bodies: (JSON, log_source or None if the line must not parse, path).
BODIES = [
    ('{"rule":{"id":"1"}}', "wazuh", None),
    ("{'rule':{'id':'1'}}", None, None),
    ('{"rule":{"id":"1"}', None, None),
    ('{"rule":{"id":"1"}} {}', None, None),
    ('{"syscheck":{}}', "wazuh", None),
    ('{"syscheck":{ }}', "wazuh", None),
    ('{"syscheck":null}', "wazuh", None),
    ('{"syscheck":""}', "wazuh", None),
    ('{"syscheck":"x"}', "fim", None),
    ('{"syscheck":{"path":"/etc/passwd","event":"added"}}', "fim", "/etc/passwd"),
    ('{"rule":{"groups":["ossec","syscheck"]}}', "fim", None),
]


@pytest.mark.parametrize("body,source,path", BODIES)
def test_ids_line(spark, body, source, path):
    lines = spark.createDataFrame([(f"Mar  5 08:00:01 host ossec: {body}",)], "value string")
    parsed = G.ids(F.col("_line"))
    rows = G.with_stages(lines.withColumn("_line", strip_line(F.col("value"))), parsed)
    row = rows.select(parsed.matched.alias("matched"), parsed.get("log_source").alias("source"), parsed.get("file_path").alias("path")).first()
    assert (row["source"] if row["matched"] else None, row["path"]) == (source, path)
