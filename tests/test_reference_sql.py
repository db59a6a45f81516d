"""Every query with a reference statement returns exactly its rows, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from shelfscan import jobs
from shelfscan.plans import reference_sql
from shelfscan.plans.reference_sql import REFERENCE_SQL
from shelfscan.sources import exports
from shelfscan.streaming import exports as st
from tests.compare import duck, same_rows

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, folder, name):
    path, con = folder
    ok, why = same_rows(getattr(jobs, name)(spark, path), con, REFERENCE_SQL[name])
    assert ok, why


BATCH_OF_STREAMS = {
    "late_receipts_from_docs": reference_sql.LATE_RECEIPTS,
    "sessions_from_docs": reference_sql.SCAN_SESSIONS,
}


@pytest.mark.parametrize("name", sorted(BATCH_OF_STREAMS))
def test_stream_batch_counterparts_match_reference(spark, folder, name):
    path, con = folder
    docs = exports.receipt_docs(spark, path)
    ok, why = same_rows(getattr(st, name)(docs), con, BATCH_OF_STREAMS[name])
    assert ok, why
