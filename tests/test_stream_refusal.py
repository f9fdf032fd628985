"""The streaming merge refuses a store with conflicting bars before it reads the stream."""

from __future__ import annotations

import pytest

from barsignals.plans import jobs
from barsignals.sources import tables
from barsignals.streaming.feed_stream import stream_into_store


def test_conflicting_store_is_refused(spark, odd, tmp_path):
    folder = str(tmp_path / "store")
    jobs.import_history(tables.read_stock_history(spark, odd), folder)
    with pytest.raises(ValueError, match="conflicting stored bars"):
        stream_into_store(spark, str(tmp_path / "landed"), folder, str(tmp_path / "checkpoint"))
