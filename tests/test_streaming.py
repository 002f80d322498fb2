"""The streamed at-bat table over several micro-batches, late and split pulls, and a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from streakline.operators import replace
from streakline.plans.refresh import at_bats_from_feed
from streakline.schemas import AT_BAT_COLUMNS, PA_FEED
from streakline.streaming.upsert import run_feed_stream, stream_at_bat_upsert


def _row(game, ab, fetched, day=dt.date(2023, 6, 1), events="single", batter=None, xba=0.4):
    return (game, day, day.year, ab, 1, "Bot" if ab % 2 else "Top", batter or 100 + ab, "N, A", "R", 7, "L",
            "AAA", "BBB", events, xba, fetched)


def test_stream_matches_batch_after_all_files_and_restart(spark):
    t1, t2, t3 = dt.datetime(2023, 6, 2, 9), dt.datetime(2023, 6, 3, 9), dt.datetime(2023, 6, 4, 9)
    files = [
        [_row(1, 1, t1), _row(1, 2, t1), _row(2, 1, t1, events="walk")],
        [_row(1, 1, t2, events="double"), _row(3, 1, t2, day=dt.date(2023, 6, 2))],   # newer pull of game 1
        [_row(1, 2, t2, events="strikeout"), _row(1, 3, t2, xba=None)],              # same pull continues
        [_row(1, 1, t1, events="home_run"), _row(2, 2, t1, events="unknown_kind")],  # late older pull: ignored
        [_row(2, 1, t3, events="single"), _row(2, 1, t3, events="single")],          # repeated rows
    ]
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    store = tempfile.mkdtemp(prefix="stream-")
    for i, rows in enumerate(files[:3]):
        spark.createDataFrame(rows, PA_FEED).coalesce(1).write.parquet(f"{feed_dir}/part{i}")
    run_feed_stream(spark, f"{feed_dir}/*", store, max_files_per_batch=1)
    # more files arrive after a stop; the stream resumes from its checkpoint
    for i, rows in enumerate(files[3:], start=3):
        spark.createDataFrame(rows, PA_FEED).coalesce(1).write.parquet(f"{feed_dir}/part{i}")
    run_feed_stream(spark, f"{feed_dir}/*", store, max_files_per_batch=1)

    everything = spark.createDataFrame([r for rows in files for r in rows], PA_FEED)
    want = sorted(tuple(r) for r in at_bats_from_feed(everything).collect())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{store}/at_bats").select(*AT_BAT_COLUMNS).collect())
    assert got == want
    counts = {r["game_date"]: (r["games"], r["at_bats"], r["hits"])
              for r in spark.read.parquet(f"{store}/daily_counts").where(F.col("at_bats") > 0).collect()}
    assert counts == {dt.date(2023, 6, 1): (2, 4, 3), dt.date(2023, 6, 2): (1, 1, 1)}
    quarantined = spark.read.parquet(f"{store}/quarantine_at_bats").count()
    assert quarantined == 1


def test_feed_is_read_as_a_folder_and_as_a_file(spark, tmp_path):
    rows = [_row(1, n, dt.datetime(2023, 6, 2, 9)) for n in range(1, 5)]
    feed = spark.createDataFrame(rows, PA_FEED)
    feed.repartition(2).write.parquet(f"{tmp_path}/folder/pa_feed.parquet")
    feed.coalesce(1).write.parquet(f"{tmp_path}/written")
    (tmp_path / "file").mkdir()
    part = next((tmp_path / "written").glob("part-*.parquet"))
    (tmp_path / "file" / "pa_feed.parquet").write_bytes(part.read_bytes())
    for kind in ("folder", "file"):
        assert stream_at_bat_upsert(spark, f"{tmp_path}/{kind}").count() == 4


def test_streamed_trailing_rates_equal_batch_rates(spark):
    from streakline.constants import HIT_KINDS
    from streakline.functions import event_name
    from streakline.plans.enrich import event_medians, game_tracking
    from streakline.plans.features import pa_rates

    t = [dt.datetime(2023, 6, d, 9) for d in range(2, 12)]
    day = [dt.date(2023, 5, d) for d in range(1, 11)]
    # Batch 1: an event kind ("field_out") whose median starts at 0 (not in play) ...
    files = [
        [_row(1, 1, t[0], day[0], "field_out", 7, 0.0), _row(1, 2, t[0], day[0], "field_out", 8, 0.0),
         _row(1, 3, t[0], day[0], "single", 7, 0.5)],
        [_row(2, 1, t[1], day[1], "field_out", 8, 0.0), _row(2, 2, t[1], day[1], "double", 9, 0.6)],
        # ... and later rows push it above 0, flipping the flag for batters of earlier games.
        [_row(3, 1, t[2], day[2], "field_out", 9, 0.3), _row(3, 2, t[2], day[2], "field_out", 9, 0.4),
         _row(3, 3, t[2], day[2], "field_out", 9, 0.5), _row(3, 4, t[2], day[2], "field_out", 9, 0.6)],
        [_row(2, 1, t[3], day[1], "strikeout", 8, None)],           # game 2 re-pulled, shorter
        [_row(4, 1, t[4], day[3], "walk", 7, None), _row(4, 2, t[4], day[3], "single", 8, 0.2)],
    ]
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    store = tempfile.mkdtemp(prefix="stream-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, PA_FEED).coalesce(1).write.parquet(f"{feed_dir}/part{i}")
    run_feed_stream(spark, f"{feed_dir}/*", store, max_files_per_batch=1)

    everything = spark.createDataFrame([r for rows in files for r in rows], PA_FEED)
    at_bats = at_bats_from_feed(everything)
    flags = event_medians(at_bats).select("events", "bip")
    enriched = (at_bats.withColumn("events", event_name("event_code"))
                .join(game_tracking(at_bats).select("game_pk", "tracked"), "game_pk")
                .join(flags, "events", "left").withColumn("h", F.col("events").isin(*HIT_KINDS)))
    cols = ["game_date", "batter", "pa_200pa", "bip_per_pa_200pa", "h_per_pa_200pa", "xh_per_pa_200pa"]
    want = sorted(tuple(r) for r in pa_rates(enriched, ["batter"]).select(*cols).collect())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{store}/trailing_batter_pa").select(*cols).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert all(abs(a - b) < 1e-12 for a, b in zip(g[3:], w[3:]))


def test_a_stop_at_any_write_leads_to_the_same_tables(spark, monkeypatch):
    """A batch changes four tables in three steps each: finish what is pending, stage, publish."""
    t = [dt.datetime(2023, 6, d, 9) for d in range(2, 6)]
    files = [[_row(9, 1, t[0], events="unknown_kind")],  # nothing to load
             [_row(1, 1, t[1], events="field_out", xba=0.0), _row(1, 2, t[1]), _row(2, 1, t[1], batter=50)],
             # Game 1 moves to another month, a batter disappears, and field_out becomes a ball in play.
             [_row(1, 1, t[2], dt.date(2023, 7, 1), "field_out", xba=0.3), _row(2, 1, t[2], batter=51)]]
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, PA_FEED).coalesce(1).write.parquet(f"{feed_dir}/part{i}")

    def tables(stop_at):
        store, steps = tempfile.mkdtemp(prefix="stream-"), []

        def stopping(step):
            def run(*args):
                steps.append(step)
                if len(steps) == 12 + stop_at:  # in the last batch
                    raise RuntimeError("stopped for the test")
                return step(*args)
            return run
        if stop_at:
            with monkeypatch.context() as patch:
                patch.setattr(replace, "stage", stopping(replace.stage))
                patch.setattr(replace, "publish", stopping(replace.publish))
                with pytest.raises(Exception, match="stopped for the test"):
                    run_feed_stream(spark, f"{feed_dir}/*", store, max_files_per_batch=1)
        run_feed_stream(spark, f"{feed_dir}/*", store, max_files_per_batch=1)
        return [sorted(map(str, spark.read.parquet(f"{store}/{name}").collect()))
                for name in ("at_bats", "daily_counts", "xba_histogram", "trailing_batter_pa")]

    whole = tables(None)
    assert len(whole[0]) == len(whole[3]) == 2 and "batter=51" in str(whole[3])
    # At-bats are staged but not in place; the histogram is published, the rates aren't.
    for stop_at in (3, 10):
        assert tables(stop_at) == whole, stop_at
