"""Uploaded files and posted payloads, checked against a plain-Python reading
of every file and body (csv and json modules) on the stored tables."""

import csv
import datetime as dt
import json
import os
import re

import duckdb
import pytest

from revlens.sources import uploads

SCALES = ["sf0.01", "odd"]
LAYOUTS = [
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}", "%d.%m.%Y %H:%M"),
    (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
    (r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}", "%Y/%m/%d %H:%M"),
]


def parse_date(text):
    if text is None:
        return None
    for pattern, fmt in LAYOUTS:
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def normalise(fields, source_type):
    rules = uploads.SHEET_ALIAS_RULES if source_type == "google_sheets" else uploads.ALIAS_RULES
    names = list(fields)
    for sub, target in rules:
        if target in names:
            continue
        for i, name in enumerate(names):
            if sub in name.lower():
                names[i] = target
                break
    return names


def table(scale, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet")
    return path, duckdb.sql(f"SELECT * FROM read_parquet('{path}')").df()


def expected_files(files):
    headers, dates, rejects, rows = {}, {}, {}, {}
    for f in files.itertuples():
        lines = f.content.split("\n")
        if lines[-1] == "":
            lines = lines[:-1]
        header = next(csv.reader([lines[0]]))
        names = normalise(header, f.source_type)
        headers[f.file_id] = (header, names)
        data = [next(csv.reader([line])) if line else [""] for line in lines[1:]]
        bad = []
        if "date" in names:
            pos = names.index("date")
            for no, fields in enumerate(data, start=1):
                text = fields[pos] if pos < len(fields) else None
                dates[(f.file_id, no)] = (text, parse_date(text))
                if parse_date(text) is None:
                    bad.append((no, text))
        if bad:
            rejects[f.file_id] = (bad[0][0], len(bad), bad[0][1])
        else:
            for no, fields in enumerate(data, start=1):
                pos = names.index("user_id") if "user_id" in names else None
                user = fields[pos] if pos is not None and pos < len(fields) else None
                rows[(f.file_id, no)] = user if user != "" else None
    return headers, dates, rejects, rows


@pytest.mark.parametrize("scale", SCALES)
def test_uploads_match_plain_python(spark, scale):
    path, files = table(scale, "upload_files")
    headers, dates, rejects, rows = expected_files(files)
    df = spark.read.parquet(path)

    got = {}
    for r in uploads.normalize_columns(df).collect():
        got.setdefault(r.file_id, []).append((r.position, r.source_column, r.column, r.renamed))
    for file_id, (header, names) in headers.items():
        want = [(i + 1, h, n, h != n) for i, (h, n) in enumerate(zip(header, names))]
        assert sorted(got[file_id]) == want

    got_dates = {(r.file_id, r.line_no): (r.date_text, r.parsed) for r in uploads.coerce_dates(df).collect()}
    assert got_dates == dates

    got_rejects = {r.file_id: (r.first_bad_line, r.bad_lines, r.bad_text)
                   for r in uploads.upload_rejects(df).collect()}
    assert got_rejects == rejects

    got_rows = {(r.file_id, r.line_no): r.user_id for r in uploads.ingest_upload_files(df).collect()}
    assert got_rows == rows


def expected_payloads(bodies):
    rejects, counts = {}, {}
    for p in bodies.itertuples():
        if p.body is None:
            rejects[p.payload_id] = "no_body"
            continue
        try:
            value = json.loads(p.body)
        except ValueError:
            rejects[p.payload_id] = "invalid_json"
            continue
        items = value if isinstance(value, list) else value.get("data") if isinstance(value, dict) else None
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            rejects[p.payload_id] = "bad_shape"
            continue
        if any(i.get("date") is not None and (not isinstance(i["date"], str) or parse_date(i["date"]) is None)
               for i in items):
            rejects[p.payload_id] = "bad_date"
            continue
        counts[p.payload_id] = items
    return rejects, counts
