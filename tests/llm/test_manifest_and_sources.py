"""The manifest, the divergence of sources and SimHash groups against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from streakline.llm import bit_fingerprints, divergence
from streakline.llm.bit_fingerprints import allocated, correlated_groups, fingerprint_links, near_copies
from streakline.llm.manifest import folded, manifest, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, extra string"
WORDS = ["Straße", "the", "The", "été", "of", "sand", "x1y", "rain", "don't", "mañana"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- manifest

def brute_force_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for each node its siblings left and right on every level."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                siblings = "".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop])
                for leaf in members[at]:
                    ways[leaf].append(siblings)
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [sha(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], ways


def test_manifest_equals_a_tree_built_in_memory(spark):
    sizes = {None: 3, "": 1, "b": 17, "a": 300, "é": 16, "Z": 2} | {f"s{i:02}": 1 for i in range(20)}
    rows = [(s, None if i % 7 == 0 else f"text {i}" * (i % 5)) for s, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    rows = [(i - 50, text, None, source, "x") for i, (source, text) in enumerate(rows)]
    found = manifest(spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit(1)), ["doc_id", "source", "text"],
                     "source", "doc_id", ("extra", "tree"))
    found = found.withColumn("folded", folded(F.col("leaf"), F.col("way"))).collect()

    def written(value: object) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[0], sha(*map(written, (r[0], s, r[1])))) for r in rows if r[3] == s) for s in order}
    tops = [brute_force_tree([leaf for _, leaf in trees[s]]) for s in order]
    root, upper = brute_force_tree([t[0] for t in tops])
    want = {key: (leaf, top, root, way + upper[i]) for i, (s, (top, ways)) in enumerate(zip(order, tops))
            for (key, leaf), way in zip(trees[s], ways)}
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(x) for x in r["way"]]) for r in found} == want
    assert {(r["folded"], r["extra"], r["tree"]) for r in found} == {(root, "x", 1)}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)], [(1, "a", "b", "c", "d")] * 40])
def test_manifest_of_few_and_of_repeated_rows(spark, rows):
    found = manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text"], "source", "doc_id")
    roots = found.select("root", folded(F.col("leaf"), F.col("way"))).collect()
    assert len(roots) == len(rows) and all(a == b for a, b in roots)
    assert len(set(roots)) <= 1


def test_values_do_not_run_into_each_other(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None)], "a string, b string")
    assert len({r[0] for r in rows.select(row_digest("a", "b")).collect()}) == 4


# ---------------------------------------------------------------- divergence of sources

def brute_force_divergence(rows: list[tuple]) -> set[tuple]:
    counts: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)
    documents: dict[str, Counter[str]] = defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents.keys() | {k[0] for k in counts}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(counter: Counter[str]) -> dict[str, int]:
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 1) // total for t in kept}

        every = shares(sum(own.values(), Counter()))
        p = {s: shares(c) for s, c in own.items()}
        for s in own:
            pairs = [(o, sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept)) for o in own if o != s]
            terms = [(t, (p[s][t] - every[t])**2 // every[t]) for t in kept if own[s][t] and p[s][t] > every[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, i, v, r) for r, (i, v) in enumerate(items, 1) if part == "pair" or r <= 200}
    return out


def test_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 40)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(WORDS + [f"{c}{d}" for c in "abcdefgh" for d in "klmnopqrst"], k=rng.choice([0, 3, 40]))),
             rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", "é", None]), "") for i in range(150)]
    rows += [(200, None, "xx", "only empty", ""), (201, "a b", "xx", "rare", ""), (202, "word " * 90000, "en", "long", ""), rows[0]]
    rows += [(300 + i, " ".join(f"{'ab'[i % 2]}{'c' * (j % 20)}{'d' * (j // 20)}" for j in range(300)), "many", f"m{i % 2}", "")
             for i in range(6)]
    found = divergence.divergence(spark.createDataFrame(rows, SCHEMA).withColumn("term", F.lit(1))).collect()
    assert {tuple(r) for r in found} == brute_force_divergence(rows)
    assert len(set(found)) == len(found)
    assert max(r["rank"] for r in found if r["part"] == "term") <= 200


def test_divergence_of_an_empty_table(spark):
    assert divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0


# ---------------------------------------------------------------- SimHash groups

def brute_force_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force_components(values: dict[int, int]) -> dict[int, int]:
    group = {k: k for k in values}
    for a in values:
        for b in values:
            if a < b and (values[a] ^ values[b]).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(300)}" for _ in range(600)]
    texts: list[str | None] = [None, "", " \t\n", "One", "one", "two words", "A B\tc", "a b c", "é é é é", "x " * 60000]
    for _ in range(150):
        words = list(base)
        words[rng.randrange(600)] = "new"
        words[rng.randrange(600)] = rng.choice(["new", "other"])
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=20)) for _ in range(60)]
    rows = [(i + 5, t, None, None, "") for i, t in enumerate(texts)]
    found = near_copies(spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit(1))).collect()
    values = {r[0]: brute_force_fingerprint(r[1]) for r in rows}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == values
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force_components(values)
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("thresholds", [[0, 0, 0], [1, -1, 0], [-1, 2, -1], [-1, 0, 1]])
@pytest.mark.parametrize("compared", [2, 1000])
def test_no_link_is_lost_whatever_the_thresholds(spark, monkeypatch, thresholds, compared):
    monkeypatch.setattr(bit_fingerprints, "COMPARED", compared)
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for _ in range(10):
            v ^= 1 << rng.randrange(64)
            v ^= 1 << rng.randrange(64) if rng.random() < 0.5 else 0
            values.add(v ^ (7 << rng.randrange(60) if rng.random() < 0.3 else 0))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    groups = [list(range(0, 20)), list(range(20, 41)), list(range(41, 64))]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), groups, thresholds).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
    want = brute_force_components(dict(zip(signed, [v % 2**64 for v in signed])))
    joined = {v: v for v in signed}
    for a, b in links:
        old, new = joined[a], joined[b]
        joined = {k: new if v == old else v for k, v in joined.items()}
    assert len(set(joined.values())) == len(set(want.values()))


def test_correlated_bits_share_a_partition_and_costs_decide_thresholds():
    correlations = np.zeros((64, 64))
    together = [3, 9, 27, 40, 41, 60]
    correlations[np.ix_(together, together)] = -0.9
    groups = correlated_groups(correlations, 3)
    assert any(set(together) <= set(g) for g in groups)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert allocated([[0, 10, 99, 999]] * 3, 0) == [0, 0, 0]
    assert allocated([[0, 5000, 9999, 99999], [0, 10, 50, 999], [0, 10, 200, 999]], 0) == [-1, 1, 0]
