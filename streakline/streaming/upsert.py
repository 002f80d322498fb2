"""Keep the at-bat table and its aggregates current while the feed arrives as a stream.

The feed is read with Structured Streaming (declared schema, progress in a checkpoint). Each
micro-batch is applied by `foreachBatch`:

1. rows with a missing or unknown event go to a quarantine table (one folder per batch id, so
   a replayed batch rewrites its own folder);
2. per game, the stored rows and the batch rows are merged and only the newest pull is kept
   (a newer pull replaces the game, the same pull adds rows, an older pull changes nothing);
   touched games are replaced in the stored table;
3. per-date totals are recomputed for the dates those games had before and after;
4. an (event kind, xba) histogram is recounted for the months of those games, so the exact
   event medians behind the in-play flag need no rescan of all months; trailing plate-appearance
   rates are recomputed only for the batters of touched games (all batters of an event kind whose
   in-play flag flipped).

After the whole feed has arrived, the tables equal the batch jobs' results. A batch that was stopped
is repeated as a whole: what it replaces was noted before its first try, and every step gives the same
result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from streakline.constants import HIT_KINDS
from streakline.functions import event_name, month_number
from streakline.operators.replace import publish, read_stored, replace_by_key, replace_partitions
from streakline.plans.features import pa_rates
from streakline.plans.refresh import quarantined_rows, typed_at_bats, with_event_check
from streakline.schemas import AT_BAT_COLUMNS, AT_BATS, PA_FEED
from streakline.plans.store import store_root

BUCKETS = 64
# A backlog is worked off in batches of so many files.
FILES_PER_BATCH = 256
STORED = StructType([*AT_BATS.fields, StructField("fetched_at", TimestampType()), StructField("month", IntegerType())])


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def _median_flags(hist: DataFrame) -> DataFrame:
    """Exact median xba per event kind from (events, xba, n) counts -> (events, bip)."""
    w = Window.partitionBy("events").orderBy("xba").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.where(F.col("xba").isNotNull())
           .withColumn("_cum", F.sum("n").over(w))
           .withColumn("_total", F.sum("n").over(Window.partitionBy("events"))))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    med = cum.groupBy("events").agg(
        F.min_by("xba", F.when(F.col("_cum") >= lo, F.col("_cum"))).alias("_lo"),
        F.min_by("xba", F.when(F.col("_cum") >= hi, F.col("_cum"))).alias("_hi"))
    kinds = hist.select("events").distinct()
    return (kinds.join(med, "events", "left")
            .select("events", F.coalesce((F.col("_lo") + F.col("_hi")) / 2 > 0, F.lit(False)).alias("bip")))


def _flags(spark: SparkSession, store: str) -> DataFrame:
    """The in-play flag of each event kind by the stored histogram: one row per known kind."""
    histogram = read_stored(spark, f"{store}/xba_histogram")
    if histogram is None:
        return spark.createDataFrame([], "events string, bip boolean")
    return _median_flags(histogram.groupBy("events", "xba").agg(F.sum("n").alias("n")))


def _state_before(store: str, epoch_id: int, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored at-bats of a batch's games, and the in-play flags, as they were before the batch was first tried.

    Both are written once per batch. A repeated batch finds its own and doesn't take changes it has made for old rows.
    """
    spark, path = games.sparkSession, f"{store}/_before"
    seen = read_stored(spark, f"{path}/epoch")
    if seen is None or seen.first()[0] != epoch_id:
        at_bats = read_stored(spark, f"{store}/at_bats")
        rows = spark.createDataFrame([], STORED) if at_bats is None else at_bats.join(games, "game_pk", "left_semi")
        rows.select(*STORED.names).write.mode("overwrite").parquet(f"{path}/at_bats")
        _flags(spark, store).write.mode("overwrite").parquet(f"{path}/flags")
        spark.createDataFrame([(epoch_id,)], "epoch long").write.mode("overwrite").parquet(f"{path}/epoch")
    return spark.read.schema(STORED).parquet(f"{path}/at_bats"), spark.read.parquet(f"{path}/flags")


def apply_batch(batch: DataFrame, epoch_id: int, store: str) -> None:
    """Apply one micro-batch of feed rows to the tables below `store`. Each step can be repeated."""
    spark = batch.sparkSession
    batch = batch.persist()
    quarantined_rows(batch).write.mode("overwrite").parquet(f"{store}/quarantine_at_bats/batch={epoch_id}")
    incoming = typed_at_bats(with_event_check(batch).where(F.col("reason").isNull()), extra=("fetched_at",)).withColumn(
        "month", month_number("game_date")).select(*STORED.names)
    if not incoming.isEmpty():
        publish(spark, f"{store}/at_bats", "month")  # what a stopped batch has left
        old, old_flags = _state_before(store, epoch_id, incoming.select("game_pk").distinct())
        _update_tables(incoming, old, old_flags, store)
    batch.unpersist()


def _update_tables(incoming: DataFrame, old: DataFrame, old_flags: DataFrame, store: str) -> None:
    spark = incoming.sparkSession
    game = Window.partitionBy("game_pk")
    newest = (old.unionByName(incoming).withColumn("_newest", F.max("fetched_at").over(game))
              .where(F.col("fetched_at") == F.col("_newest")).drop("_newest").dropDuplicates(["game_pk", "at_bat"]))
    replace_by_key(newest, f"{store}/at_bats", ["game_pk"], "month", "at_bats")
    table = spark.read.parquet(f"{store}/at_bats").withColumn("events", event_name("event_code"))
    touched = old.unionByName(table.join(incoming.select("game_pk").distinct(), "game_pk", "left_semi").select(*STORED.names))
    months = [r[0] for r in touched.select("month").distinct().collect()]
    recent = table.where(F.col("month").isin(months))

    # Totals of every date that the games had before or have now.
    dates = touched.select("game_date").distinct()
    counts = recent.join(dates, "game_date", "left_semi").groupBy("game_date").agg(
        F.count_distinct("game_pk").alias("games"), F.count(F.lit(1)).alias("at_bats"),
        F.count(F.when(F.col("events").isin(*HIT_KINDS), 1)).alias("hits")).withColumn("season", F.year("game_date"))
    replace_by_key(counts, f"{store}/daily_counts", ["game_date"], "season", "daily_counts", replaced=dates)

    # The histogram is kept by month, so only the months of these games are counted again.
    replace_partitions(recent.groupBy("month", "events", "xba").agg(F.count(F.lit(1)).alias("n")), f"{store}/xba_histogram", "month", months)
    flags = F.broadcast(_flags(spark, store))

    # Trailing rates may change for the batters of these games, and for all batters of an event kind whose flag flipped.
    flipped = flags.join(old_flags.withColumnRenamed("bip", "_was"), "events", "full").where(
        ~F.coalesce("bip", F.lit(False)).eqNullSafe(F.coalesce("_was", F.lit(False)))).select("events")
    batters = touched.select("batter").union(table.join(F.broadcast(flipped), "events", "left_semi").select("batter")).distinct()
    batters = batters.withColumn("bucket", _bucket("batter"))
    mine = table.join(batters, "batter")
    tracked = (table.join(mine.select("game_pk").distinct(), "game_pk", "left_semi")
               .groupBy("game_pk").agg((F.coalesce(F.sum("xba"), F.lit(0.0)) > 0).alias("tracked")))
    rated = mine.join(tracked, "game_pk").join(flags, "events", "left").withColumns(
        {"bip": F.coalesce("bip", F.lit(False)), "h": F.col("events").isin(*HIT_KINDS)})
    replace_by_key(pa_rates(rated, ["batter"]).withColumn("bucket", _bucket("batter")), f"{store}/trailing_batter_pa", ["batter"],
                   "bucket", "trailing_batter_pa", replaced=batters)


def run_feed_stream(spark: SparkSession, feed_dir: str, store: str, pattern: str = "*.parquet",
                    max_files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every feed file that has arrived in `feed_dir` (available-now trigger).

    Progress is kept in `<store>/_checkpoint`; running again resumes after the last
    committed micro-batch, and a file is never applied twice.
    """
    reader = spark.readStream.schema(PA_FEED).option("pathGlobFilter", pattern).option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(feed_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch: apply_batch(df, epoch, store))
             .option("checkpointLocation", f"{store}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_store(spark: SparkSession, source_dir: str) -> str:
    store = store_root(spark, source_dir, "stream")
    # A pattern as the path finds the feed as a single file and as a folder of part files.
    run_feed_stream(spark, f"{source_dir}/pa_feed.parque[t]", store)
    return store


def stream_at_bat_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The at-bat table maintained from the feed read as a stream."""
    store = stream_store(spark, source_dir)
    return spark.read.parquet(f"{store}/at_bats").select(*AT_BAT_COLUMNS)


def stream_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-date games, at-bats and hits of the streamed at-bat table."""
    store = stream_store(spark, source_dir)
    return (spark.read.parquet(f"{store}/daily_counts").where(F.col("at_bats") > 0)
            .select("game_date", "games", "at_bats", "hits"))


def stream_trailing_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 200-PA batter rates kept current as the feed streams in."""
    store = stream_store(spark, source_dir)
    return spark.read.parquet(f"{store}/trailing_batter_pa").drop("bucket").select(
        "game_date", "batter", "pa_200pa", "bip_per_pa_200pa", "h_per_pa_200pa", "xh_per_pa_200pa")
