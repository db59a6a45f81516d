"""The raw export reader on whole export files: every line is parsed or rejected, never lost.

DuckDB's JSON functions give an independent count of the lines that are
complete documents with a receipt id, and of the user each names.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfscan.sources.exports import parse_receipt_export_lines, receipt_jsonl
from tests.compare import rows

FOLDERS = ("sf0.001", "odd")

# Receipt id and user of each complete document line; userid stands in for a missing userId.
VALID_LINES_SQL = """
SELECT file_name, line_no,
       json_extract_string(line, '$._id."$oid"') AS _id,
       coalesce(json_extract_string(line, '$.userId'), json_extract_string(line, '$.userid')) AS userId
FROM receipt_jsonl
WHERE trim(line) <> ''
  AND json_valid(line)
  AND json_extract_string(line, '$._id."$oid"') IS NOT NULL
"""


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.exists(f"{path}/receipt_jsonl.parquet"):
        pytest.skip(f"{path} has no receipt_jsonl")
    return path


def test_every_line_is_parsed_or_rejected(spark, folder):
    lines = receipt_jsonl(spark, folder)
    docs, rejects = parse_receipt_export_lines(lines)
    non_blank = lines.filter(F.trim("line") != "").count()
    assert docs.count() + rejects.count() == non_blank
    assert rejects.filter(~F.col("reason").isin("malformed_json", "no_receipt_id")).count() == 0


def test_parsed_documents_match_duckdb(spark, folder):
    docs, _ = parse_receipt_export_lines(receipt_jsonl(spark, folder))
    con = duckdb.connect()
    con.sql(f"CREATE VIEW receipt_jsonl AS SELECT * FROM read_parquet('{folder}/receipt_jsonl.parquet')")
    want = rows(con.sql(VALID_LINES_SQL).df())
    got = rows(docs.select("file_name", "line_no", "_id", "userId").toPandas())
    assert got == want
