"""Typed scans of the raw source tables.

Every source is read with its declared schema, so a Parquet scan reads only the declared
columns and filters written later in a plan reach the scan as pushed predicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.schemas import RAW_SCHEMAS
from streakline.session import read_if_any, work_dir


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw table `name` below `source_dir` with its declared schema.

    `fmt` may be "parquet" (default), "json" (JSON lines) or "csv" (with a header row); the
    same declared schema applies, so no format infers types.
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(source_path(source_dir, name))
    base = f"{source_dir.rstrip('/')}/{name}"
    if fmt == "json":
        return spark.read.schema(schema).json(base)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", "true").csv(base)
    raise ValueError(f"unknown format {fmt!r}")


def derived_table(spark: SparkSession, source_dir: str, name: str, build: Callable[[], DataFrame],
                  partition_by: tuple[str, ...] = ()) -> DataFrame:
    """A table made from the raw tables, built once for all jobs as long as its sources don't change.

    It is stored below the work folder under a version that any added, replaced or removed source file changes.
    A table whose job was stopped has no marker _SUCCESS and is built again.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    state = files.load(source_dir).agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)"))).first()[0]
    path = f"{work_dir(spark)}/derived/{hashlib.sha1(f'{source_dir} {state}'.encode()).hexdigest()[:16]}/{name}"
    if read_if_any(lambda: spark.read.format("binaryFile").load(f"{path}/_SUCCESS")) is None:
        build().write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)
