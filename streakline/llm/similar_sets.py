"""Groups of documents with nearly the same word shingles: a Jaccard join by signatures of hash partitions.

Two documents link when the Jaccard similarity of their shingle sets reaches 0.75. Sets of one size
band spread their shingles over as many partitions of the hash space as the band has members; each
non-empty partition gives one signature, the hash of what the set has in it. Similar sets differ in
few shingles, and each spoils one partition at most, so they agree on at least a known number of
signatures. Sets close to the next band's sizes also enumerate signatures there.

1. Equal sets are one class from the start.
2. Signatures that occur once are dropped, then classes with fewer of them than any link needs.
3. Each signature names its best-connected class as hub. Classes are compared with the hub they
   share most with: a large group of copies costs one comparison per copy, not one per pair.
4. Hubs whose classes didn't all link get them compared in blocks, by matrix products. Each block
   returns the links that connect it, not all pairs.
5. Connected components over the links, by repeated star contraction in stored tables.

Up to 256 shingles the agreement is certain (the pigeonhole principle). Of larger sets, a fixed share
of the hash space is used; a pair at the threshold then agrees on 55 signatures on average, and on
fewer than the 18 asked for once in some 10^11 pairs.

Defined results: null, empty and blank texts have empty sets and link with nothing. A text with
fewer than five words has one shingle, the whole text. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.tables import documents
from streakline.llm.words import chunks, mixed, shingles, split_words
from streakline.session import materialize

WORDS = 5
PERCENT = 75
# Sets above this size are represented by a share of the hash space that holds 128 to 256 shingles.
WHOLE_SETS = 256
SURE_AGREEMENT = 18
# A block of classes holds about so many shingles and so many sets at most: two blocks are compared
# in a dense matrix of all their sets.
BLOCK_ELEMENTS = 1 << 20
BLOCK_SETS = 1 << 11
# A task compares about so many blocks.
TASK_BLOCKS = 16


def shingle_sets(texts: Iterator[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in chunks(texts):
        found = split_words(part, lower=True)
        hashes, first = shingles(found, words)
        at = np.searchsorted(found.text[first], np.arange(len(part) + 1))
        own = np.searchsorted(found.text, np.arange(len(part) + 1))
        for i in range(len(part)):
            if at[i] < at[i + 1]:
                yield np.unique(hashes[at[i]:at[i + 1]])
            else:  # fewer words than a shingle has: the whole sequence, if there is any
                rest = found.hashes[own[i]:own[i + 1]]
                yield mixed(np.array([sum(int(h) * 31**k for k, h in enumerate(rest, 1)) % 2**64], np.uint64)
                            ) if len(rest) else rest


def _band_signatures(shingle_set: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Signatures of a set in the band of sizes up to 2**band, and how many of them a link shares."""
    size, top = len(shingle_set), 1 << band
    partitions = 4 * top if top <= 32 else min(top, WHOLE_SETS)
    used = shingle_set
    if top > WHOLE_SETS:
        used = used[:np.searchsorted(used, np.uint64(2**64 // (top // WHOLE_SETS)))]
        place = used // np.uint64(2**64 // (top // WHOLE_SETS) // partitions + 1)
    else:
        place = used // np.uint64(2**64 // partitions + 1)
    if not len(used):
        return used, 0
    first = np.flatnonzero(np.diff(place, prepend=np.uint64(2**64 - 1)))
    signatures = mixed(np.add.reduceat(mixed(used), first) + mixed(place[first] + np.uint64(band << 32)))
    # Sets of sizes a and b that link differ in (a + b) / 7 shingles at most.
    larger = min(size * 100 // PERCENT, top)
    needed = SURE_AGREEMENT if top > WHOLE_SETS else len(first) - (size + larger) // 7
    return signatures >> np.uint64(20), max(1, needed)


def signatures(shingle_set: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(band, shared signatures that a link needs, signatures) for the bands a set belongs to."""
    if not len(shingle_set):
        return []
    own = max(0, int(len(shingle_set) - 1).bit_length())
    bands = [own] + [own + 1] * (100 * len(shingle_set) > PERCENT * (1 << own))
    return [(b, needed, found) for b in bands for found, needed in [_band_signatures(shingle_set, b)]]


def _describe(text: Column) -> Column:
    """A struct (n_shingles, class): the size of a text's set and a hash that equal sets share."""

    @F.pandas_udf("n_shingles long, class long")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(len(s), _class(s)) for s in shingle_sets(texts)], columns=["n_shingles", "class"])

    return describe(text)


def _class(shingle_set: np.ndarray) -> int:
    place = np.arange(1, len(shingle_set) + 1, dtype=np.uint64)
    total = np.add.reduce(mixed(shingle_set + place), dtype=np.uint64)
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def _all_signatures(docs: DataFrame) -> DataFrame:
    """(signature, class, band, needed) of every document's set."""

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[int] = set()
            rows: list[tuple[int, int, int, np.ndarray]] = []
            held = 0
            for found in shingle_sets(batch["text"]):
                name = _class(found)
                if name in seen:
                    continue
                seen.add(name)
                own = [(name, *x) for x in signatures(found)]
                rows += own
                held += sum(len(x[3]) for x in own)
                if held > 1 << 20:
                    yield _flat(rows)
                    rows, held = [], 0
            if rows:
                yield _flat(rows)

    return docs.select("text").mapInPandas(emit, "signature long, class long, band short, needed short")


def _flat(rows: list[tuple[int, int, int, np.ndarray]]) -> pd.DataFrame:
    counts = [len(r[3]) for r in rows]
    column = lambda i, kind: np.repeat(np.array([r[i] for r in rows], kind), counts)
    return pd.DataFrame({"signature": np.concatenate([r[3] for r in rows]).view(np.int64),
                         "class": column(0, np.int64), "band": column(1, np.int16), "needed": column(2, np.int16)})


def _sets_of(docs: DataFrame) -> DataFrame:
    """(class, shingles) of documents with columns class and text."""

    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s.view(np.int64) for s in shingle_sets(texts)])

    return docs.select("class", sets("text").alias("shingles"))


def _linked(shared: Column, a: Column, b: Column) -> Column:
    return 100 * shared >= PERCENT * (a + b - shared)


def _block_links(names: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the classes of one pair of blocks as all their links would."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    same = elements[1:] == elements[:-1]
    common = np.append(same, False) | np.append(False, same)
    elements, owner = elements[common], owner[common]
    column = np.cumsum(np.diff(elements, prepend=elements[:1]) != 0)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = min((1 << 24) // len(sets) + 1, int(column[-1]) + 1) if len(column) else 1
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        shared += part @ part.T
    linked = 100 * shared >= PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, False)
    links, left = [], set(np.flatnonzero(linked.any(0)).tolist())
    while left:  # walk each connected part once
        queue = [left.pop()]
        while queue:
            here = queue.pop()
            for there in np.flatnonzero(linked[here]).tolist():
                if there in left:
                    left.remove(there)
                    queue.append(there)
                    links.append((names[here], names[there]))
    return links


def _links_of_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of several pairs of blocks, told apart by hub, _i and _j."""
    rows = rows.drop_duplicates(["hub", "_i", "_j", "class"]).sort_values(["hub", "_i", "_j"])
    names, sets = rows["class"].to_numpy(), rows["shingles"].tolist()
    at = rows[["hub", "_i", "_j"]].to_numpy()
    first = np.append(np.flatnonzero(np.append(True, (at[1:] != at[:-1]).any(1))), len(at))
    links = [x for a, b in zip(first[:-1], first[1:]) if b - a > 1 for x in _block_links(names[a:b], sets[a:b])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def class_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) between classes that connect them as all links of the similarity join would.

    `docs` has the columns doc_id and text, `classes` the class of each doc_id.
    """
    found = materialize(_all_signatures(docs), "signatures")
    repeated = found.groupBy("signature").agg(F.min("class").alias("_a"), F.max("class").alias("_b")).where(
        "_a <> _b").select("signature")
    shared = materialize(found.join(repeated, "signature").distinct(), "shared-signatures")
    enough = shared.groupBy("class", "band").agg(F.count("*").alias("degree"), F.max("needed").alias("needed")).where(
        "degree >= needed").drop("needed")
    kept = shared.join(enough, ["class", "band"])
    hubs = kept.groupBy("signature").agg(F.max(F.struct("degree", "class"))["class"].alias("hub"))
    member = materialize(kept.join(hubs, "signature").groupBy("hub", "class").count(), "hubs")
    best = member.groupBy("class").agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))
    # One document stands for its class, and only classes that may link have their sets stored.
    first = classes.join(member.select("class").distinct(), "class", "left_semi").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"))
    sets = materialize(_sets_of(docs.join(first, "doc_id").dropDuplicates(["class"])), "sets")
    hub_sets = sets.withColumnsRenamed({"class": "hub", "shingles": "_others"})
    n = F.size(F.array_intersect("shingles", "_others"))
    compared = materialize(
        best.where("class <> hub").join(sets, "class").join(hub_sets, "hub")
        .where(_linked(n, F.size("shingles"), F.size("_others"))).select(F.col("class").alias("a"), F.col("hub").alias("b")),
        "hub-links")
    # Hubs whose classes didn't all link with one and the same class.
    root = member.join(compared.withColumnsRenamed({"a": "class", "b": "_root"}), "class", "left").withColumn(
        "_root", F.coalesce("_root", "class"))
    open_hubs = root.groupBy("hub").agg(F.min("_root").alias("_a"), F.max("_root").alias("_b")).where("_a <> _b")
    rest = materialize(member.select("hub", "class").join(open_hubs.select("hub"), "hub").join(sets, "class"), "rest")
    blocks = materialize(rest.groupBy("hub").agg(F.sum(F.size("shingles")).alias("_size"), F.count("*").alias("_sets"))
                         .withColumn("_blocks", F.ceil(F.greatest(
                             F.col("_size") / BLOCK_ELEMENTS, F.col("_sets") / BLOCK_SETS)).cast("int")), "blocks")
    # A pair of blocks is a group of its own. Hubs of one block are mostly small; they are put together by the megabyte.
    small, dealt_size = blocks.agg(F.sum(F.when(F.col("_blocks") == 1, F.col("_size"))),
                                   F.sum(F.col("_size") * F.col("_blocks"))).first()
    pair = F.xxhash64("hub", "_i", "_j")
    together = F.when(F.col("_blocks") > 1, pair).otherwise(F.pmod(pair, F.lit(1 + 2 * (small or 0) // BLOCK_ELEMENTS)))
    own = F.pmod(F.xxhash64("class"), F.col("_blocks")).cast("int")
    dealt = rest.join(blocks, "hub").withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "hub", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), "_blocks", "class",
        "shingles").withColumn("_group", together).drop("_blocks")
    # Tasks grow in number with what is compared, not in size.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                (dealt_size or 0) // (TASK_BLOCKS * BLOCK_ELEMENTS))
    return compared.unionByName(dealt.repartition(tasks, "_group").groupBy("_group").applyInPandas(
        _links_of_blocks, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Each round points every node and its larger neighbours to the smallest of them, which ends in
    stars. Rounds grow with the logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
                        .distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        large = large.unionByName(least.where("_least < a").select("a", F.col("_least").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias(
            "e")).select("e.*").where("a <> b").distinct()
        edges = materialize(small, "edges")
        # Done when each node points to one that points nowhere itself.
        tops = edges.select(F.col("b").alias("a")).distinct()
        if edges.join(tops, "a", "left_semi").isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of documents with columns doc_id and text."""
    described = materialize(docs.select("doc_id", _describe(F.col("text")).alias("found")).select("doc_id", "found.*"),
                            "shingle-classes")
    groups = components(class_links(docs.select("doc_id", "text"), described.select("doc_id", "class")))
    classes = described.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "_group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class")))
    smallest = classes.where("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("_first"))
    return classes.join(smallest, "_group", "left").select(
        "doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(documents(spark, source_dir))
