"""Parse jobs against their reference SQL, on the regular and the odd data set."""

from __future__ import annotations

import pytest

from logwarden.plans import parsing as P
from tests.compare import assert_same

CASES = [
    (P.parse_ssh_lines, P.PARSE_SSH_LINES_SQL),
    (P.parse_web_lines, P.PARSE_WEB_LINES_SQL),
    (P.parse_fim_lines, P.PARSE_FIM_LINES_SQL),
    (P.parse_firewall_lines, P.PARSE_FIREWALL_LINES_SQL),
    (P.parse_ids_lines, P.PARSE_IDS_LINES_SQL),
    (P.parse_windows_lines, P.PARSE_WINDOWS_LINES_SQL),
    (P.parse_generic_syslog_lines, P.PARSE_GENERIC_SYSLOG_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_parse_matches_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same(job(spark, path), con, sql)
