"""Set similarity, repeated strings and repeated lines against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections import Counter

from pyspark.sql import functions as F

from streakline.llm import similar_sets
from streakline.llm.line_dedup import MIN_LINES, MIN_WORDS, remove_repeated_lines
from streakline.llm.repeats import LENGTH, remove_repeats, rows_that_share
from streakline.llm.similar_sets import similar_documents

SCHEMA = "doc_id long, text string"
VOCABULARY = [f"w{i}" for i in range(400)]


def near_copies(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts: groups of edited copies around the 0.75 limit, equal texts and odd rows."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for size in (7, 12, 30, 60, 150, 300, 700):
        base = [rng.choice(VOCABULARY) for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            words = list(base)
            for _ in range(max(1, edits * size // 150) if edits else 0):
                words[rng.randrange(size)] = rng.choice(VOCABULARY)
            texts.append(" ".join(words))
    texts += [None, "", "  \n\t ", "one", "ONE", "two words", "two words", "A b c d e", "a B\tc d\ne", "x " * 5000]
    return list(enumerate(texts))


def brute_force_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    def shingles(text: str | None) -> set[tuple[str, ...]]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {key: shingles(text) for key, text in rows}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_groups_equal_all_pairs(spark):
    rows = near_copies(3)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force_groups(rows)
    assert len(found) == len(rows)


def test_large_groups_are_compared_in_bounded_blocks(spark, monkeypatch, tmp_path):
    # Made-up texts around one original, most of them less alike than the limit.
    rng = random.Random(4)
    base = [rng.choice(VOCABULARY) for _ in range(60)]
    rows = [(i, " ".join(rng.choice(VOCABULARY) if rng.random() < 0.03 else w for w in base)) for i in range(300)]
    compare = similar_sets._links_of_blocks

    def noted(group):
        (tmp_path / uuid.uuid4().hex).write_text(str(group["class"].nunique()))
        return compare(group)

    monkeypatch.setattr(similar_sets, "BLOCK_SETS", 20)
    monkeypatch.setattr(similar_sets, "_links_of_blocks", noted)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force_groups(rows)
    sizes = [int(p.read_text()) for p in tmp_path.iterdir()]
    assert len(sizes) > 10 and max(sizes) <= 80


def test_groups_of_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_force_repeats(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, str]]:
    data = {key: (text or "").encode() for key, text in rows}
    starts = Counter(t[i:i + LENGTH] for t in data.values() for i in range(len(t) - LENGTH + 1))
    expected = {}
    for key, text in data.items():
        gone = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            if starts[text[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[key] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_strings_equal_all_windows(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared, exact, short = word(700), word(LENGTH), word(LENGTH)[:340]
    texts = [word(300) + shared + word(90), word(10) + shared, shared[5:500] + word(800), word(50) + shared[150:620],
             exact, word(3) + exact + word(3), short, "x" + short, None, "", "a" * 900, "ab" * 500,
             word(200) + shared[:450] + word(5) + shared[440:], word(2000)]
    rows = list(enumerate(texts))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in found}
    assert got == brute_force_repeats(rows)


def test_rows_of_a_frequent_value_are_dealt_over_tasks(spark):
    value = F.when(F.col("id") % 2 == 0, -1).when(F.col("id") < 100, F.col("id") % 10).otherwise(F.col("id"))
    rows = spark.range(0, 40000, 1, 8).select("id", value.alias("core"))
    small = {"adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "adaptive.skewJoin.skewedPartitionFactor": "2",
             "adaptive.advisoryPartitionSizeInBytes": "10k", "autoBroadcastJoinThreshold": "-1"}
    before = {f"spark.sql.{k}": spark.conf.get(f"spark.sql.{k}") for k in small}
    try:
        for name, size in small.items():
            spark.conf.set(f"spark.sql.{name}", size)
        found = rows_that_share(rows, "core").select("id", "core", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    assert sorted(r["id"] for r in found) == [i for i in range(40000) if i % 2 == 0 or i < 100]
    assert len({r["task"] for r in found if r["core"] == -1}) > 1


def test_repeated_strings_of_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_later_runs_of_lines_go(spark):
    run = "first\n second \n\nthird\nfourth"
    rows = [(1, f"own\n{run}\nend"), (2, f"{run}\nmore"), (3, "second\nthird"), (4, None), (5, ""),
            (6, "third\nfourth\nend\nnew"), (7, "a\na\na\na\na"), (8, "own\nfirst\nother\nthird")]
    found = {r["doc_id"]: (r["text"], r["_removed"]) for r in
             remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("more", 5), 3: ("second\nthird", 0), 4: (None, 0), 5: ("", 0),
                     6: ("new", 3), 7: ("a", 4), 8: (rows[7][1], 0)}


def test_later_copies_of_long_paragraphs_go(spark):
    paragraph = " ".join(f"word{i}" for i in range(51))
    half, rest = " ".join(f"left{i}" for i in range(30)), " ".join(f"right{i}" for i in range(21))
    short = " ".join(f"few{i}" for i in range(50))
    rows = [(1, f"{paragraph}\n{half}\n\n{rest}\n{short}"), (2, f"start\n {paragraph}\nend"), (3, paragraph),
            (4, f"{half}\n{rest}\nnew"), (5, f"{half}\nbetween\n{rest}"), (6, short)]
    found = {r["doc_id"]: (r["text"], r["_removed"]) for r in
             remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("start\nend", 1), 3: ("", 1), 4: ("new", 2), 5: (rows[4][1], 0),
                     6: (short, 0)}


def brute_force_lines(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    seen: set[tuple[str, ...]] = set()
    left = {}
    for key, text in rows:  # in ascending order of keys
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        gone: set[int] = set()
        for start in range(len(full)):
            for n in range(1, MIN_LINES + 1):
                at = full[start:start + n]
                run = tuple(lines[i].strip(" ") for i in at)
                if len(at) < n or n < MIN_LINES and sum(len(x.split()) for x in run) < MIN_WORDS:
                    continue
                if run in seen:
                    gone |= set(range(at[0], at[-1] + 1))
                seen.add(run)
        left[key] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return left


def test_line_removal_equals_all_windows(spark):
    # Few different lines, so that runs overlap, repeat within a text and meet at every offset.
    rng = random.Random(9)
    lines = [*"abcdefgh", "", "  ", " a", " ".join(f"long{i}" for i in range(60)), " ".join(f"half{i}" for i in range(26))]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.choice((1, 2, 3, 5, 9, 14)))) for _ in range(150)]
    rows = list(enumerate([*texts, None, "", "a\n" * 3000, texts[0], "z\ny\n" * 3000]))
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == brute_force_lines(rows)


def test_line_removal_keeps_other_columns(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "x", 7), (2, "a\nb\nc", None, 8)],
                                 "doc_id long, text string, repeated string, n long")
    found = remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "_removed"]
    assert sorted((r["doc_id"], r["text"], r["repeated"], r["n"]) for r in found.collect()) == [
        (1, "a\nb\nc", "x", 7), (2, "", None, 8)]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
