"""Refreshing a folder of CSV files in place."""

from __future__ import annotations

import os

from barsignals.plans import jobs, store
from barsignals.sources import tables
from oracle_support import same_rows


def _files(folder):
    return {f.name: (f.inode(), f.stat().st_mtime_ns) for f in os.scandir(folder) if f.name.endswith(".csv")}


def test_missing_csv_folder_is_an_empty_store(spark, sf001, tmp_path):
    inputs = [read(spark, sf001) for read in (tables.read_listing_sh, tables.read_listing_sz, tables.read_bar_feed)]
    rows = jobs.refresh_csv_store(spark, str(tmp_path / "none"), *inputs).collect()
    expected = store.initial_history_build(spark, sf001).collect()
    assert same_rows([tuple(r) for r in rows], [tuple(r) for r in expected]) is None
