"""Ingest and packet jobs against their reference SQL."""

from __future__ import annotations

import pytest

from logwarden.plans import ingest_jobs as IJ
from logwarden.plans import parsing as PS
from tests.compare import assert_same

CASES = [
    (IJ.ingest_shipped_lines, IJ.INGEST_SHIPPED_LINES_SQL),
    (IJ.ingest_report, IJ.INGEST_REPORT_SQL),
    (IJ.fleet_ingest_by_filename, IJ.FLEET_INGEST_BY_FILENAME_SQL),
    (PS.parse_mixed_chain, PS.PARSE_MIXED_CHAIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql(spark, dataset, job, sql):
    path, con = dataset
    assert_same(job(spark, path), con, sql)


def test_resolve_packet_agents_matches_sql(spark, dataset):
    path, con = dataset
    assert_same(IJ.resolve_packet_agents(spark, path), con, IJ.RESOLVE_PACKET_AGENTS_SQL)
