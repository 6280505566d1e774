"""Delivered-file validation and parsing against Python's csv module, file by file."""

import csv
import io
import os

import pytest

from txlake.model import NA_TOKENS, SOURCE_COLUMNS
from txlake.plans import landing as jobs


def python_view(payload, dataset):
    """(reason, records as dicts) for one delivered file, parsed with the csv module."""
    if payload is None:
        return "missing", []
    raw = bytes(payload)
    if not raw.strip():
        return "empty", []
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", []
    text = text.removeprefix("\ufeff")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, data = rows[0], rows[1:]
    if any(len(r) > len(header) for r in data):
        return "malformed", []
    if not data:
        return "header_only", []
    out = []
    for r in data:
        d = {h: (r[i] if i < len(r) else None) for i, h in enumerate(header)}
        out.append({c: (None if d.get(c) in NA_TOKENS or d.get(c) is None else d[c]) for c in SOURCE_COLUMNS[dataset]})
    return None, out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_validation_and_records_match_python_csv(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    files = spark.read.parquet(f"{folder}/landing_files.parquet").collect()
    expected = {f["file_id"]: python_view(f["payload"], f["dataset_name"]) for f in files}
    status = {r["file_id"]: (r["reason"], r["data_records"]) for r in jobs.source_validation(spark, folder).collect()}
    assert status == {k: (reason, len(recs)) for k, (reason, recs) in expected.items()}
    names = {f["file_id"]: f["file_name"] for f in files}
    want = sorted((names[k], *[r[c] for c in SOURCE_COLUMNS["transactions"]])
                  for k, (reason, recs) in expected.items() if reason is None
                  for r in recs if next(f for f in files if f["file_id"] == k)["dataset_name"] == "transactions")
    got = sorted(tuple(r) for r in jobs.csv_raw_scan(spark, folder).collect())
    assert got == [tuple(w) for w in want]
