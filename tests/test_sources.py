"""Snapshot sources: a CSV round trip and the clean table written by crawl date."""

from __future__ import annotations

import os
import tempfile
from crawlpulse.sources.snapshots import (
    clean_snapshots,
    read_clean_snapshots,
    read_raw_snapshots,
    table_path,
    write_clean_snapshots,
)
from tests.conftest import data_dir


def sorted_rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_clean_table_round_trip(spark):
    snaps = clean_snapshots(read_raw_snapshots(spark, table_path(data_dir("odd"), "crawl_rows")))
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "snapshots")
    write_clean_snapshots(snaps, out)
    back = read_clean_snapshots(spark, out)
    assert back.columns == snaps.columns
    assert sorted_rows(back, back.columns) == sorted_rows(snaps, snaps.columns)
    assert any(name.startswith("crawl_date=") for name in os.listdir(out))
