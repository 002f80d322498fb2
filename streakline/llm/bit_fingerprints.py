"""Groups of near copies by SimHash: 64-bit fingerprints that differ in two bits at most.

A bit of a fingerprint is set if it is set in more than half of the hashes of a text's three-word
shingles, so texts that share most shingles have fingerprints that are nearly equal.

Links are found by the generalised pigeonhole principle:

1. The 64 bits are dealt to a few partitions, correlated bits to the same one, by their correlations
   over all fingerprints. The other partitions then tell fingerprints apart better.
2. Each partition gets a threshold of its own, -1 to leave it out. If the thresholds add up to
   2 - partitions + 1, two linked fingerprints are within the threshold in at least one of them.
   Dynamic programming picks the thresholds with the fewest probes and candidates. How many fingerprints
   share a partition's value is counted over all of them; wider thresholds are estimated from that.
3. Fingerprints are probed by partition values and compared with those of the same value.
4. Values that more than a fixed number of fingerprints have are left out of step 3. Their fingerprints are
   joined with all their neighbours of one bit: two that share a neighbour differ in two bits at most, and the
   other way round. That takes 65 rows a fingerprint, however many there are.

Copies of a text are one fingerprint throughout, and components are found over fingerprints.

Defined results: null, empty and blank texts have the fingerprint 0 and are linked like all others. A
text of one or two words has one shingle, all of it. Texts of any length are read as wholes; rows with
equal doc_ids are each returned; an empty table gives an empty result. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from streakline.llm.similar_sets import components
from streakline.llm.tables import documents, with_value
from streakline.session import materialize

WORDS = 3
SEED = 42
BITS = 64
DISTANCE = 2
PARTITIONS = 3
# Fingerprints that share a partition's value are compared with each other up to this number.
COMPARED = 64
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes) -> int:
    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(WORDS)])) if len(words) >= WORDS else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


@F.pandas_udf(LongType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint((t or "").encode("utf-8", "replace")) for t in texts], dtype="int64")


# ---------------------------------------------------------------- partitions and thresholds

def bit_statistics(fingerprints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Correlations of every two bits over all fingerprints, and the share of pairs that each bit differs in."""
    size = BITS + 1  # the bits as -1 and 1, and a constant beside them

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            bits = np.unpackbits(batch["fingerprint"].to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
            signs = np.pad(bits.astype(np.float32) * 2 - 1, ((0, 0), (0, 1)), constant_values=1)
            total += signs.T @ signs
        yield pd.DataFrame({"pair": np.arange(size * size), "total": total.ravel().astype(np.int64)})

    sums = np.zeros(size * size)
    for pair, total in fingerprints.select("fingerprint").mapInPandas(products, "pair int, total long").groupBy("pair").sum("total").collect():
        sums[pair] = total
    means = (sums / max(1, sums[-1])).reshape(size, size)
    mean = means[-1, :-1]
    spread = np.sqrt(np.maximum(1 - mean**2, 1e-9))
    return (means[:-1, :-1] - np.outer(mean, mean)) / np.outer(spread, spread), (1 - mean**2) / 2


def correlated_groups(correlations: np.ndarray, partitions: int) -> list[list[int]]:
    """Bits in groups of nearly equal size: each group begins with the two most correlated bits left and
    takes the bit that is most correlated with it until it is full. Bit 0 is the highest."""
    strength = np.abs(correlations)
    np.fill_diagonal(strength, -1)
    left, groups = list(range(len(correlations))), []
    for size in [len(part) for part in np.array_split(np.arange(len(correlations)), partitions)]:
        among = strength[np.ix_(left, left)]
        group = [left[i] for i in np.unravel_index(among.argmax(), among.shape)][:size]
        while len(group) < size:
            rest = [b for b in left if b not in group]
            group.append(rest[int(strength[np.ix_(rest, group)].mean(1).argmax())])
        left = [b for b in left if b not in group]
        groups.append(sorted(group))
    return groups


def allocated(costs: list[list[float]], total: int) -> list[int]:
    """The cheapest thresholds that add up to `total`; costs[i][t + 1] is what partition i costs at threshold t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for threshold, more in enumerate(own, -1):
                at = used + threshold
                if at not in step or cost + more < step[at][0]:
                    step[at] = cost + more, [*chosen, threshold]
        best = step
    return best[total][1]


def _costs(rows: int, shared: float, differ: list[float]) -> list[float]:
    """Probes and candidates of a partition at each threshold from -1 on.

    `shared` candidates have equal values, and bit i of the partition differs in a share `differ[i]` of all
    pairs. For each distance more, pairs are as many times as frequent as the bits' odds to differ make them.
    """
    costs, probes = [0.0], 0
    sums = [1.0] + [0.0] * DISTANCE  # elementary symmetric sums of the odds
    for share in differ:
        for k in range(DISTANCE, 0, -1):
            sums[k] += share / (1 - share) * sums[k - 1]
    for threshold in range(DISTANCE + 1):
        probes += len(list(combinations(range(len(differ)), threshold)))
        costs.append(rows * probes + shared * sum(sums[:threshold + 1]))
    return costs


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _values(groups: list[list[int]], thresholds: list[int]) -> Column:
    """The partition values a fingerprint is probed by: its own, and those within the partition's threshold."""
    fp = F.col("fingerprint")
    return F.array(*[
        F.struct(F.lit(i).cast("short").alias("part"), fp.bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.lit(_mask(flipped))).alias("value"))
        for i, (bits, threshold) in enumerate(zip(groups, thresholds))
        for distance in range(threshold + 1) for flipped in combinations(bits, distance)])


def partition_plan(fingerprints: DataFrame, partitions: int = PARTITIONS) -> tuple[list[list[int]], list[int]]:
    """Groups of bits and their thresholds for a table of distinct fingerprints."""
    correlations, differ = bit_statistics(fingerprints)
    groups = correlated_groups(correlations, partitions)
    loads = (fingerprints.select(F.explode(_values(groups, [0] * partitions)).alias("at")).groupBy("at.part", "at.value").count()
             .groupBy("part").agg(F.sum("count").alias("rows"), F.sum(F.least(F.col("count"), F.lit(BITS)) * F.col("count")).alias("shared")))
    found = {r["part"]: r for r in loads.collect()}
    costs = [_costs(found[i]["rows"], float(found[i]["shared"]), [float(differ[b]) for b in bits]) if i in found
             else [0.0] * (DISTANCE + 2) for i, bits in enumerate(groups)]
    return groups, allocated(costs, DISTANCE - partitions + 1)


# ---------------------------------------------------------------- links and groups

def fingerprint_links(fingerprints: DataFrame, groups: list[list[int]], thresholds: list[int]) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints as all their links would."""
    probes = materialize(fingerprints.select("fingerprint", F.explode(_values(groups, thresholds)).alias("at"))
                         .select("fingerprint", "at.*"), "probes")
    sizes = materialize(probes.groupBy("part", "value").count().where("count > 1"), "shared-values")
    few = probes.join(sizes.where(F.col("count") <= COMPARED), ["part", "value"])
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE
    compared = few.select("part", "value", F.col("fingerprint").alias("a")).join(
        few.select("part", "value", F.col("fingerprint").alias("b")), ["part", "value"]).where("a < b").where(near).select("a", "b")
    many = probes.join(sizes.where(F.col("count") > COMPARED), ["part", "value"], "left_semi").select("fingerprint").distinct()
    around = materialize(many.select("fingerprint", F.explode(F.array("fingerprint", *[
        F.col("fingerprint").bitwiseXOR(F.lit(_mask([b]))) for b in range(BITS)])).alias("near")), "neighbours")
    # A neighbour has at most 65 fingerprints around it; each is linked with the smallest.
    least = around.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return compared.unionByName(around.join(least, "near").select(F.col("fingerprint").alias("a"), "b").where("a <> b"))


def near_copies(docs: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of documents with columns doc_id and text.

    The fingerprint is a long, the component the smallest doc_id that links lead to.
    """
    rows = materialize(docs.select("doc_id", _fingerprints("text").alias("fingerprint")), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")), "distinct-fingerprints")
    links = fingerprint_links(distinct, *partition_plan(distinct, partitions))
    linked = components(links).withColumnRenamed("node", "fingerprint")
    member = materialize(distinct.join(linked, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), "members")
    smallest = member.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = materialize(with_value(member, smallest, "component").select("fingerprint", "component_id"), "components")
    return with_value(rows, named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document in hex, and its group of near copies."""
    return near_copies(documents(spark, source_dir)).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
