"""The feed read from CSV and JSON-lines files with the declared schema equals the Parquet read."""

from __future__ import annotations

import tempfile

from streakline.plans.refresh import at_bats_from_feed
from streakline.sources import read_raw


def test_feed_formats_agree(spark, sf001):
    parquet = read_raw(spark, sf001, "pa_feed")
    folder = tempfile.mkdtemp(prefix="formats-")
    parquet.write.mode("overwrite").option("header", "true").csv(f"{folder}/pa_feed")
    from_csv = read_raw(spark, folder, "pa_feed", fmt="csv")
    want = sorted(map(tuple, at_bats_from_feed(parquet).collect()))
    assert sorted(map(tuple, at_bats_from_feed(from_csv).collect())) == want
    json_folder = tempfile.mkdtemp(prefix="formats-")
    parquet.write.mode("overwrite").json(f"{json_folder}/pa_feed")
    from_json = read_raw(spark, json_folder, "pa_feed", fmt="json")
    assert sorted(map(tuple, at_bats_from_feed(from_json).collect())) == want
