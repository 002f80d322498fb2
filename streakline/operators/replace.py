"""Refresh of stored, partitioned Parquet tables.

`replace_by_key` deletes every stored row whose key occurs in the incoming batch and inserts
the batch; `replace_partitions` swaps whole partitions. Only partitions that a batch touches are
rewritten (dynamic partition overwrite), and running the same batch again leaves the same table.

A table is never read and overwritten in one job. The new partitions are first written to a folder
beside the table, `<table>.pending`. A job that is stopped before that copy is complete hasn't changed
the table; one that is stopped later leaves a complete copy, from which the next refresh finishes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.session import read_if_any


@dataclass(frozen=True)
class RefreshCounts:
    table: str
    deleted: int
    added: int


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at `path`, or None when it was never written."""
    return read_if_any(lambda: spark.read.parquet(path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end: the last file a job writes is the marker _SUCCESS."""
    return read_if_any(lambda: spark.read.format("binaryFile").load(f"{path}/_SUCCESS")) is not None


def _write_partitions(df: DataFrame, path: str, partition_col: str, mode: str = "dynamic") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(partition_col).parquet(path))


# ---------------------------------------------------------------- staged copy and publishing

def stage(rows: DataFrame, path: str, partition_col: str, partitions: set) -> None:
    """Write the new content of `partitions` beside the table. Marker rows name them, as some may become empty."""
    spark = rows.sparkSession
    names = spark.createDataFrame([(p,) for p in sorted(partitions)], "_p long").select(
        F.col("_p").cast(rows.schema[partition_col].dataType).alias(partition_col), F.lit(True).alias("_marker"))
    rows.withColumn("_marker", F.lit(False)).unionByName(names, allowMissingColumns=True).write.mode("overwrite").parquet(f"{path}.pending")


def publish(spark: SparkSession, path: str, partition_col: str) -> int:
    """Put a complete staged copy in place, if there is one, and clear it. Doing so twice does no harm.

    Returns the number of rows put in place.
    """
    pending = f"{path}.pending"
    if not is_complete(spark, pending):
        return 0
    staged = spark.read.parquet(pending)
    found = {r[0]: r[1] for r in staged.groupBy(partition_col).agg(F.count(F.when(~F.col("_marker"), 1))).collect()}
    rows = staged.where("NOT _marker").drop("_marker")
    if any(found.values()):
        _write_partitions(rows, path, partition_col)
    nothing = spark.createDataFrame([], rows.drop(partition_col).schema)
    for value in [p for p, n in found.items() if not n]:  # a dynamic overwrite leaves these as they are
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    if found:
        spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(pending)
    return sum(found.values())


# ---------------------------------------------------------------- refreshes

def _staged_batch(incoming: DataFrame, path: str, partition_col: str) -> tuple[DataFrame, int, set]:
    """The batch written once, with its number of rows and its partitions; only the partition column is read for these."""
    incoming.write.mode("overwrite").parquet(f"{path}.incoming")
    batch = incoming.sparkSession.read.schema(incoming.schema).parquet(f"{path}.incoming")
    rows = {r[0]: r[1] for r in batch.groupBy(partition_col).count().collect()}
    return batch, sum(rows.values()), set(rows)


def replace_by_key(incoming: DataFrame, path: str, keys: list[str], partition_col: str, name: str = "table",
                   sort_within: list[str] | None = None, replaced: DataFrame | None = None) -> RefreshCounts:
    """Replace all stored rows that share a key with `incoming`, then report rows deleted and added.

    `incoming` must carry `partition_col`, a whole number. Partitions touched are those of the incoming rows
    and those holding stored rows of a replaced key. `replaced` has the keys to delete if they are more than
    those of `incoming`. An empty batch changes nothing.
    """
    spark = incoming.sparkSession
    publish(spark, path, partition_col)
    batch, added, partitions = _staged_batch(incoming, path, partition_col)
    stored = read_stored(spark, path)
    deleted = 0
    if stored is not None:
        gone = (batch if replaced is None else replaced).select(*keys).distinct()
        hit = {r[0]: r[1] for r in stored.join(gone, keys, "left_semi").groupBy(partition_col).count().collect()}
        deleted, partitions = sum(hit.values()), partitions | set(hit)
        kept = stored.where(F.col(partition_col).isin(sorted(partitions))).join(gone, keys, "left_anti")
        batch = kept.unionByName(batch.select(*stored.columns))
    if partitions:
        if sort_within:  # rebalancing keeps a partition together but splits it over tasks if it is large
            batch = batch.hint("rebalance", partition_col).sortWithinPartitions(*sort_within)
        stage(batch, path, partition_col, partitions)
        publish(spark, path, partition_col)
    return RefreshCounts(name, deleted, added)


def replace_partitions(incoming: DataFrame, path: str, partition_col: str, partitions: list, name: str = "table") -> RefreshCounts:
    """Replace the listed partitions as wholes with `incoming` and report rows deleted and added."""
    spark = incoming.sparkSession
    publish(spark, path, partition_col)
    stored = read_stored(spark, path)
    deleted = 0 if stored is None else stored.where(F.col(partition_col).isin(partitions)).count()
    stage(incoming, path, partition_col, set(partitions))
    return RefreshCounts(name, deleted, publish(spark, path, partition_col))


def overwrite_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Full reset: replace the whole table (every partition) with `df`."""
    _write_partitions(df, path, partition_col, mode="static")
