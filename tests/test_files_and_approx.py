"""Crawl-file reports against a brute-force reading with Python's csv module,
and the approximate reports against exact counts."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import math
import re

import pytest

from crawlpulse import jobs
from crawlpulse.sources.snapshots import RAW_COLUMNS
from tests.conftest import data_dir

TIME_RE = re.compile(r"^\d{4}[-/]\d{1,2}[-/]\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?$")


def parse_time(text):
    if text is None or not TIME_RE.match(text):
        return None
    date, clock = text.replace("/", "-").split(" ")
    y, m, d = (int(x) for x in date.split("-"))
    parts = [int(x) for x in clock.split(":")] + [0]
    try:
        return dt.datetime(y, m, d, parts[0], parts[1], parts[2])
    except ValueError:
        return None


def brute_force_files(pdf_rows):
    """Per file: header, data line count, malformed count, parsed and late counts."""
    files = collections.defaultdict(list)
    landed = {}
    for r in pdf_rows:
        files[r["file_name"]].append((r["line_no"], r["line"]))
        landed[r["file_name"]] = min(landed.get(r["file_name"], r["landed_at"]), r["landed_at"])
    out = {}
    for name, lines in files.items():
        lines.sort()
        header = lines[0][1].split(",")
        data = [line for no, line in lines if no > 1]
        malformed = parsed = late = 0
        file_day = dt.date.fromisoformat(name[6:16])
        for line in data:
            fields = next(csv.reader([line])) if line != "" else [""]
            if len(fields) != len(header):
                malformed += 1
                continue
            value = fields[header.index("crawler_time")] if "crawler_time" in header else None
            when = parse_time(value or None)
            if when is not None:
                parsed += 1
                late += when.date() < file_day
        out[name] = dict(header=header, data=len(data), malformed=malformed, parsed=parsed, late=late, landed=landed[name])
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def expected(spark, folder):
    rows = spark.read.parquet(f"{folder}/crawl_files.parquet").collect()
    return brute_force_files([r.asDict() for r in rows])


def test_late_lines(spark, folder, expected):
    got = {r["file_name"]: r for r in jobs.late_lines(spark, folder).collect()}
    assert set(got) == set(expected)
    for name, e in expected.items():
        g = got[name]
        assert (g["data_lines"], g["parsed_lines"], g["late_lines"]) == (e["data"], e["parsed"], e["late"]), name
        assert g["landed_at"] == e["landed"]
        assert g["file_day"] == dt.date.fromisoformat(name[6:16])


def test_file_header_report(spark, folder, expected):
    standard = list(RAW_COLUMNS)
    got = {r["file_name"]: r for r in jobs.file_header_report(spark, folder).collect()}
    assert set(got) == set(expected)
    for name, e in expected.items():
        g = got[name]
        assert g["columns"] == e["header"]
        assert g["standard"] == (e["header"] == standard)
        assert g["complete"] == (sorted(e["header"]) == sorted(standard) and len(e["header"]) == 12)
        assert (g["data_lines"], g["malformed_lines"]) == (e["data"], e["malformed"]), name


def test_redelivered_files(spark, folder):
    rows = spark.read.parquet(f"{folder}/crawl_files.parquet").collect()
    content = collections.defaultdict(dict)
    landed = {}
    for r in rows:
        content[r["file_name"]][r["line_no"]] = r["line"]
        landed[r["file_name"]] = min(landed.get(r["file_name"], r["landed_at"]), r["landed_at"])
    groups = collections.defaultdict(list)
    for name, lines in content.items():
        groups[tuple(sorted(lines.items()))].append((landed[name], name))
    expected = {}
    for members in groups.values():
        members.sort()
        first = members[0][1]
        for when, name in members[1:]:
            expected[name] = (first, when, len(content[name]))
    got = {r["file_name"]: (r["copy_of"], r["landed_at"], r["lines"]) for r in jobs.redelivered_files(spark, folder).collect()}
    assert got == expected


def test_approx_daily_comments_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {(r["crawl_date"], r["user"]): r["comments"] for r in jobs.account_daily_activity(spark, folder).collect()}
    approx = {(r["crawl_date"], r["user"]): r["comments_seen"] for r in jobs.approx_daily_comments_seen(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        if n == 0:
            assert approx[key] == 0
        else:
            assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


def test_approx_rate_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    by_user = collections.defaultdict(list)
    for r in jobs.post_rate(spark, folder).select("user", "like").collect():
        by_user[r["user"]].append(r["like"])
    got = {r["user"]: r for r in jobs.approx_rate_quantiles(spark, folder).collect()}
    assert set(got) == set(by_user)
    for user, values in by_user.items():
        values.sort()
        n = len(values)
        assert got[user]["n"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "like_p50"), (0.9, "like_p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[user][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (user, col)
