"""A Merkle manifest of a table: one digest for the whole, and a proof for every row.

Rows are leaves, ordered by a key within their group (a source, say). Sixteen consecutive nodes make
a parent, until one node is left of each group; the groups' nodes, in the order of the groups, make
one tree more, whose top is the root. A digest is the lowercase hex SHA-256 of its inputs, one after
another; a node that is alone in its tree is passed on as it is.

A level is a pivot: conditional aggregates spread a parent's children over sixteen columns. All
columns joined and hashed are the parent; all but a child's own column are its siblings. Going down
again, each child adds its siblings to those of its parent, which gives every row its way to the root.

Positions come from a range shuffle and the row counts of its partitions, so that a group as large
as the table is ordered by many tasks.

Defined results: a null value is written as `-`, and rows whose group is null form the first group.
Rows with equal keys are ordered by their digests. Texts of any length count as wholes. An empty table
gives an empty manifest. Only the named columns are read, so other columns can't clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.tables import documents
from streakline.session import materialize

FANOUT = 16
SLOTS = [f"c{k}" for k in range(FANOUT)]
WAY = "array<struct<left: string, right: string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, so that none runs into the next."""
    written = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def folded(digest: Column, way: Column) -> Column:
    """The root that a digest leads to when it is joined with the siblings on its way, level by level."""
    return F.aggregate(way, digest, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def _placed(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows (tree, node) with their `place` in the tree by `order`, from 0, and the tree's number of `members`."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id counts the sorted rows of a partition in its low 33 bits, and the partitions above them.
    dealt = materialize(rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("_id", F.monotonically_increasing_id())
                        .withColumn("_part", F.shiftright("_id", 33)), "ordered-nodes")
    runs = dealt.groupBy("tree", "_part").agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
    runs = runs.selectExpr(
        "tree", "_part", "_first - coalesce(sum(_rows) over (partition by tree order by _part rows between "
        "unbounded preceding and 1 preceding), 0) AS _start", "sum(_rows) over (partition by tree) AS members")
    return dealt.join(runs, ["tree", "_part"]).select("tree", (F.col("_id") - F.col("_start")).alias("place"), "members", "node")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The parents of each level from the lowest up, with their children in columns and their own digest."""
    levels = []
    most = nodes.agg(F.max("members")).first()[0] or 0
    while True:
        own = [F.first(F.when(F.col("place") % FANOUT == k, F.col("node")), ignorenulls=True).alias(c)
               for k, c in enumerate(SLOTS)]
        parents = nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), "members").agg(*own)
        joined = F.sha2(F.concat_ws("", *[f"{c}.digest" for c in SLOTS]), 256)
        levels.append(materialize(parents.withColumn(
            "digest", F.when(F.col("members") == 1, F.col("c0.digest")).otherwise(joined)), "level"))
        most = -(-most // FANOUT)
        if most <= 1:
            return levels
        nodes = levels[-1].select("tree", "place", F.expr(f"(members + {FANOUT - 1}) div {FANOUT}").alias("members"),
                                  F.struct("digest").alias("node"))


def _leaves(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each leaf with what `tops` (tree, top, way) says of its tree, and with its whole way up."""
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels):
        children = []
        for k, c in enumerate(SLOTS):
            left, right = [F.concat_ws("", F.lit(""), *[f"{s}.digest" for s in part]) for part in (SLOTS[:k], SLOTS[k + 1:])]
            children.append(F.struct(F.lit(k).alias("slot"), F.col(c).alias("node"), left.alias("left"), right.alias("right")))
        child = level.join(above, ["tree", "place"]).select(
            "tree", "place", "members", "top", "way", F.explode(F.array(*children)).alias("child")).where("child.node IS NOT NULL")
        siblings = F.when(F.col("members") > 1, F.array(F.struct("child.left", "child.right"))).otherwise(F.array())
        above = child.select("tree", (F.col("place") * FANOUT + F.col("child.slot")).alias("place"), "child.node", "top",
                             F.concat(siblings.cast(WAY), "way").alias("way"))
    return above


def manifest(rows: DataFrame, columns: list[str], group: str, key: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """(key, leaf, subroot, root, way, *carry) of every row.

    `columns` are what a leaf is the digest of, `way` has the siblings left and right of a row's node on
    each level up to the root, and `carry` names further columns to keep.
    """
    # Null comes before every text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    node = F.struct(row_digest(*columns).alias("digest"), F.col(key).alias("key"), F.struct(F.lit(0), *carry).alias("kept"))
    levels = _levels(_placed(rows.select(tree.alias("tree"), node.alias("node")), F.col("node.key"), F.col("node.digest")))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.struct("digest", F.col("tree").alias("key")).alias("node"))
    upper = _levels(_placed(subroots, F.col("node.key")))
    root = upper[-1].select("digest").first()
    tops = _leaves(upper, rows.sparkSession.createDataFrame([("", None, [])], f"tree string, top string, way {WAY}"))
    tops = materialize(tops.select(F.col("node.key").alias("tree"), F.col("node.digest").alias("top"), "way"), "subroots")
    return _leaves(levels, tops).select(
        F.col("node.key").alias(key), F.col("node.digest").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root[0]).cast("string").alias("root"), "way", *[F.col("node.kept")[c].alias(c) for c in carry])


def documents_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which one in five may have been altered.

    The altered copy has its capital letters A to Z made small. `folded_root` is what a copy's row leads
    to, and `verified` says whether that is the root.
    """
    values = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*values, F.translate("text", UPPER, LOWER)))
    found = manifest(documents(spark, source_dir).withColumn("altered", altered), [*values, "text"], "source", "doc_id", ("altered",))
    siblings = F.array_join(F.transform("way", lambda at: F.concat(at["left"], at["right"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf"), F.col("way")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
