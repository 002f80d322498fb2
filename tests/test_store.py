"""Replace-by-key refresh: overlapping batches, repeated batches, counts; replayed batch counts."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from streakline.operators import replace
from streakline.operators.replace import read_stored, replace_by_key, replace_partitions
from streakline.plans.refresh import at_bats_from_feed, since_scan
from streakline.plans.store import refresh_replay
from streakline.schemas import PA_FEED

D = dt.date(2023, 6, 1)


def _feed_row(game, ab, fetched, events="single", xba=0.5):
    return (game, D, 2023, ab, 1, "Top", 100 + ab, "Name, A", "R", 7, "R", "AAA", "BBB", events, xba, fetched)


def _feed(spark, rows):
    return spark.createDataFrame(rows, PA_FEED)


def test_replace_twice_equals_once(spark):
    store = tempfile.mkdtemp(prefix="store-")
    t1, t2 = dt.datetime(2023, 6, 2, 9), dt.datetime(2023, 6, 9, 9)
    first = at_bats_from_feed(_feed(spark, [_feed_row(1, 1, t1), _feed_row(1, 2, t1), _feed_row(2, 1, t1)]))
    c1 = replace_by_key(first.withColumn("season", F.year("game_date")), f"{store}/t", ["game_pk"], "season")
    assert (c1.deleted, c1.added) == (0, 3)
    # a later, shorter pull of game 1 replaces both of its rows
    second = at_bats_from_feed(_feed(spark, [_feed_row(1, 1, t2, "double")]))
    c2 = replace_by_key(second.withColumn("season", F.year("game_date")), f"{store}/t", ["game_pk"], "season")
    assert (c2.deleted, c2.added) == (2, 1)
    c3 = replace_by_key(second.withColumn("season", F.year("game_date")), f"{store}/t", ["game_pk"], "season")
    assert (c3.deleted, c3.added) == (1, 1)
    rows = sorted((r["game_pk"], r["at_bat"], r["event_code"]) for r in spark.read.parquet(f"{store}/t").collect())
    assert rows == [(1, 1, 1), (2, 1, 0)]


def test_newest_pull_quarantine_and_copies(spark):
    t1, t2 = dt.datetime(2023, 6, 2, 9), dt.datetime(2023, 6, 3, 9)
    rows = [_feed_row(1, 1, t1), _feed_row(1, 2, t1),
            _feed_row(1, 1, t2), _feed_row(1, 1, t2),                   # a repeated row in one pull
            _feed_row(1, 2, t2, events="truncated_pa"),                 # unknown kind: quarantined
            _feed_row(2, 1, t1, events=None)]                           # null event: quarantined
    got = sorted((r["game_pk"], r["at_bat"]) for r in at_bats_from_feed(_feed(spark, rows)).collect())
    assert got == [(1, 1)]


def test_replayed_batches_count_deletes_adds_and_quarantine(spark):
    t1, t2, t3 = dt.datetime(2023, 6, 2, 9), dt.datetime(2023, 6, 2, 18), dt.datetime(2023, 6, 5, 9)
    rows = [_feed_row(1, 1, t1), _feed_row(1, 2, t1),
            _feed_row(1, 1, t2), _feed_row(1, 2, t2), _feed_row(1, 3, t2),  # same day, later pull wins
            _feed_row(1, 1, t3), _feed_row(2, 1, t3), _feed_row(2, 2, t3, events=None)]
    got = {r["batch_date"]: (r["deleted"], r["added"], r["quarantined"]) for r in refresh_replay(_feed(spark, rows)).collect()}
    assert got[dt.date(2023, 6, 2)] == (0, 3, 0)
    assert got[dt.date(2023, 6, 5)] == (3, 2, 1)


def test_daily_refresh_runs_again_to_the_same_tables(spark, sf001):
    from streakline.plans.store import run_daily_refresh, stored_table
    from streakline.schemas import AT_BAT_COLUMNS, GAME_COLUMNS, PLAYER_COLUMNS

    store = tempfile.mkdtemp(prefix="daily-")
    first = run_daily_refresh(spark, sf001, store, "2015-04-20")
    tables = {n: sorted(map(tuple, stored_table(spark, store, n, cols).collect()))
              for n, cols in [("at_bats", AT_BAT_COLUMNS), ("games", GAME_COLUMNS), ("players", PLAYER_COLUMNS)]}
    again = run_daily_refresh(spark, sf001, store, "2015-04-20")
    for n, cols in [("at_bats", AT_BAT_COLUMNS), ("games", GAME_COLUMNS), ("players", PLAYER_COLUMNS)]:
        assert sorted(map(tuple, stored_table(spark, store, n, cols).collect())) == tables[n]
    by_table = {c.table: c for c in again}
    assert by_table["at_bats"].deleted == by_table["at_bats"].added == first[0].added > 0
    log = spark.read.parquet(f"{store}/refresh_log").collect()
    assert {r["table"] for r in log} >= {"at_bats", "games", "players", "quarantine_at_bats"}


def _table(spark, rows):
    return spark.createDataFrame(rows, "game_pk long, season int, at_bat int")


def test_empty_batch_leaves_the_table(spark):
    path = tempfile.mkdtemp(prefix="store-")
    replace_by_key(_table(spark, [(1, 2023, 1)]), f"{path}/t", ["game_pk"], "season")
    counts = replace_by_key(_table(spark, []), f"{path}/t", ["game_pk"], "season")
    assert (counts.deleted, counts.added) == (0, 0)
    assert spark.read.parquet(f"{path}/t").count() == 1


def test_only_game_of_a_season_moves_to_another(spark):
    path = tempfile.mkdtemp(prefix="store-")
    replace_by_key(_table(spark, [(1, 2022, 1), (2, 2023, 1)]), f"{path}/t", ["game_pk"], "season")
    counts = replace_by_key(_table(spark, [(1, 2023, 1)]), f"{path}/t", ["game_pk"], "season",
                            sort_within=["at_bat"])
    assert (counts.deleted, counts.added) == (1, 1)
    rows = sorted((r["game_pk"], r["season"]) for r in read_stored(spark, f"{path}/t").collect())
    assert rows == [(1, 2023), (2, 2023)]


def test_season_refreshed_to_nothing_is_emptied(spark):
    path = tempfile.mkdtemp(prefix="store-")
    replace_partitions(_table(spark, [(1, 2022, 1), (2, 2023, 1)]), f"{path}/t", "season", [2022, 2023])
    counts = replace_partitions(_table(spark, []), f"{path}/t", "season", [2022])
    assert (counts.deleted, counts.added) == (1, 0)
    assert [r["season"] for r in read_stored(spark, f"{path}/t").collect()] == [2023]
    assert read_stored(spark, f"{path}/missing") is None


def test_stop_between_staging_and_publishing_loses_no_game(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    replace_by_key(_table(spark, [(1, 2022, 1), (2, 2023, 1), (3, 2023, 1)]), path, ["game_pk"], "season")
    publish = replace.publish

    def torn(spark, path, partition_col):
        """Stops while the season is swapped: its old rows are gone, the new ones not in place."""
        if replace.is_complete(spark, f"{path}.pending") and not spark.read.parquet(f"{path}.pending").isEmpty():
            spark.createDataFrame([], "game_pk long, at_bat int").write.mode("overwrite").parquet(f"{path}/season=2023")
            raise RuntimeError("stopped for the test")
        publish(spark, path, partition_col)
    with monkeypatch.context() as patch:
        patch.setattr(replace, "publish", torn)
        with pytest.raises(RuntimeError):
            replace_by_key(_table(spark, [(3, 2023, 7)]), path, ["game_pk"], "season")
    assert sorted(r["game_pk"] for r in read_stored(spark, path).collect()) == [1]
    again = replace_by_key(_table(spark, [(3, 2023, 7)]), path, ["game_pk"], "season")
    assert (again.deleted, again.added) == (1, 1)
    assert sorted(map(tuple, read_stored(spark, path).select("game_pk", "season", "at_bat").collect())) == [(1, 2022, 1), (2, 2023, 1), (3, 2023, 7)]


def test_scan_since_a_date_reads_only_its_months(spark, sf001):
    plan = since_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0] and "202301" in plan
