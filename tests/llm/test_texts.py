"""Text operators on small made-up rows: exact round trips, brute-force counts and defined edge cases."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streakline.llm import (
    fingerprints, language_id, licenses, packing, quality, sampled_pieces, surrogates,
)

SCHEMA = "doc_id long, text string"
ODD = [None, "", " ", "\n\n", "a", "word " * 3000, "ÄÖ ß é 日本語 👍🏽 ▁x  \t y", "<|endoftext|>", "0 1 2", "a" * 5000]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def test_base_counts_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [*ODD, *[" ".join(rng.choice("ab cd ef| #x é\n \n".split(" ")) for _ in range(n)) for n in (9, 10, 40, 200)],
             "a b c d e\nq\na b c d e\nq\n \n", "one two three four five six seven eight nine ten"]
    found = frame(spark, texts).select("doc_id", quality.judge(F.col("text"), None).alias("r")).select("doc_id", "r.*")
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)), text[:50]
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert row["kept"] == (not row["base_failed"])


def test_quality_on_rows_not_learned_from():
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "light", "the"]) for _ in range(50))
    bad = lambda: " ".join(rng.choice(["WIN!!", "$$$", "click|", "###", "the"]) for _ in range(50))
    model = quality.fit([f() for _ in range(60) for f in (good, bad)], np.array([1, 0] * 60))
    judged = quality._score([f().encode() for _ in range(20) for f in (good, bad)], model)
    assert ((judged.quality >= 0.5) == ([True, False] * 20)).all()
    assert judged.quality.between(0, 1).all()
    assert quality.fit(["only good"] * 8, np.ones(8)) is None


def test_language_of_held_out_documents(spark, sf001):
    rows = language_id.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_copies_leave_room_for_other_texts(spark):
    texts = [f"text number {i} of this language" for i in range(40)]
    plain = spark.createDataFrame([("en", t) for t in texts], "lang string, text string")
    copied = spark.createDataFrame([("en", t) for t in texts for _ in range(50)], "lang string, text string")
    assert language_id.learn(copied, rows_per_language=40) == language_id.learn(plain, rows_per_language=40)


def test_language_edge_cases(spark):
    model = language_id.CompressionModel(("de", "en"), (b" der die das und ist nicht mit ", b" the and of is not with "))
    texts = [*ODD, "Der Hund und die Katze ist nicht das", "THE AND OF IS NOT WITH THE"]
    rows = {r["doc_id"]: r["f"] for r in frame(spark, texts).select(
        "doc_id", language_id.classify(F.col("text"), model).alias("f")).collect()}
    assert [rows[i]["lang_pred"] for i in (0, 1, 2, 3, 8)] == ["und"] * 5
    assert rows[10]["lang_pred"] == "de" and rows[11]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    none = language_id.learn(spark.createDataFrame([], "lang string, text string"))
    assert none.languages == ()
    assert frame(spark, texts).select(language_id.classify(F.col("text"), none)["lang_pred"]).distinct().count() == 1


def test_sampled_pieces_give_the_text_back(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = frame(spark, [*ODD, *["the same unbelievable sentence"] * 40])
    cut = lambda df: {r["doc_id"]: r["r"] for r in df.select(
        "doc_id", sampled_pieces.encode_sampled(F.col("text"), F.col("doc_id"), model).alias("r")).collect()}
    found = cut(docs)
    assert found[0]["ids"] is None and found[1]["ids"] == []
    assert all(r["lossless"] and r["n_pieces"] == len(r["ids"]) for i, r in found.items() if i)
    assert len({tuple(found[i]["ids"]) for i in range(len(ODD), len(ODD) + 40)}) > 1
    assert cut(docs.repartition(7)) == found


def test_samples_follow_path_weights():
    sampler = sampled_pieces.PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.5)
    text = "the"
    index = {b: i for i, b in enumerate(sampler.bytes) if b and i > 258}

    def paths(rest: bytes):
        if not rest:
            yield ()
        for n in range(1, len(rest) + 1):
            if rest[:n] in index:
                yield from ((index[rest[:n]], *tail) for tail in paths(rest[n:]))

    weight = {p: np.exp(sum(sampler.weight[i] for i in p)) for p in paths(b" " + text.encode())}
    drawn = Counter(tuple(x.tolist()) for x in sampler.encode([text] * 20000, list(range(20000))))
    assert set(drawn) <= set(weight)
    for path, w in weight.items():
        assert abs(drawn[path] / 20000 - w / sum(weight.values())) < 0.015


def test_long_words_are_drawn_whole():
    sampler = sampled_pieces.PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.5)
    for text in ("international" * 700, "\U0001f980" * 3000, " " * 500 + "word", "a\n" + "é" * 2000 + " b"):
        draws = sampler.encode([text] * 3, [1, 2, 1])
        assert [sampler.decode(ids) for ids in draws] == [text] * 3
        assert np.array_equal(draws[0], draws[2])
    # Pieces stand across every position of a long word in as many draws as of a short one.
    across = np.zeros(13 * 40)
    for ids in sampler.encode(["international" * 40] * 400, list(range(400))):
        ends = np.cumsum([len(sampler.bytes[i]) for i in ids.tolist()]) - 1
        across += ~np.isin(np.arange(1, len(across) + 1), ends)
    share = across.reshape(40, 13)[1:-1] / 400
    assert np.abs(share - share.mean(axis=0)).max() < 0.15


def test_packing_places_every_piece_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *["same text"] * 30, "Don't STOP, it's 12:30. ΑΣ ΣΣ. İstanbul İ. a,. b", *["x y " * n for n in range(1, 40)]]
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(frame(spark, texts), path, max_tokens=64).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    by_sequence: dict[int, list] = {}
    for r in rows:
        part = np.array(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    for members in by_sequence.values():
        members.sort()
        assert [o for o, _ in members] == [sum(n for _, n in members[:i]) for i in range(len(members))]
        assert sum(n for _, n in members) <= 64
    assert len(by_sequence) <= sum(map(len, ids.values())) / 64 * 1.02 + 1
    assert packing.pack_documents(frame(spark, texts).limit(0), path).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_length_as_often_as_there(seed):
    rng = random.Random(seed)
    lengths = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(60)}
    used, filled = Counter(), Counter()
    for slot in packing.plan(lengths, 100):
        assert slot.first == used[slot.length]
        used[slot.length] += slot.count
        for i in range(slot.count):
            assert slot.offset == filled[slot.sequence + i]
            filled[slot.sequence + i] += slot.length
    assert used == lengths and max(filled.values()) <= 100


def test_licences_in_order():
    known = {licenses.normalise(s): n for n, s in licenses.SENTENCES.items()}
    text = (f"Notes\nReleased under the MIT License.\nOther words. {licenses.SENTENCES['bsd-grant']}\n\n"
            f"{licenses.SENTENCES['bsd-source']}\n{licenses.SENTENCES['bsd-binary']} LICENSED under cc by-nc 4.0. End")
    found = licenses.match_rules(licenses.recognise(licenses.SENTENCE_END.split(text), known))
    assert [x["licence"] for x in found] == ["MIT", "BSD-2-Clause", "CC-BY-NC-4.0"]


def licences_of(text):
    cut = [s for s in licenses.SENTENCE_END.split(text) if s.strip()]
    return [x["licence"] for x in licenses.match_rules(licenses.recognise(cut, licenses.known_sentences()))]


@pytest.mark.parametrize("mark", ["", " * ", "# ", "// ", "-- "])
def test_licences_in_source_headers(mark):
    known = licenses.SENTENCES
    comment = lambda text: "\n".join((mark + x).rstrip() for x in text.split("\n"))
    wrapped = lambda name: textwrap.fill(known[name], 60)
    assert licences_of(comment(f"Copyright A. Author\n\n{wrapped('mit-grant')}\n\n{wrapped('mit-notice')}\n")) == ["MIT"]
    assert licences_of(comment(f"{wrapped('bsd-grant')}\n1. {wrapped('bsd-source')}\n2. {wrapped('bsd-binary')}\n"
                               f"3. {wrapped('bsd-names')}")) == ["BSD-3-Clause"]


@pytest.mark.parametrize("clause", [
    "Neither the name of Example Org nor the names of its contributors may",
    "Neither the name of Example, Inc. nor the names of its\n * contributors may",
    "Neither the name of Example Inc.\n * nor the names of its contributors may",
    "Neither the names of the owners nor of any contributors may",
    "The name of A. Author may not",
])
def test_three_clauses_with_any_owner(clause):
    known = licenses.SENTENCES
    text = f"{known['bsd-grant']}\n1. {known['bsd-source']}\n2. {known['bsd-binary']}\n3. "
    end = "be used to endorse or promote products derived from this software without specific prior written permission."
    assert licences_of(f"{text}{clause} {end}\n\nMore.") == ["BSD-3-Clause"]
    assert licences_of(f"{text}{clause} be blamed.") == ["BSD-2-Clause"]


def test_statements_in_other_words():
    expected = {
        "This code is released under the MIT License.": ["MIT"],
        "The source code is made available under the terms of the MIT licence.": ["MIT"],
        "These files are licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "This project is distributed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "This code is not released under the MIT License.": [],
        "We asked them whether the code is released under the MIT License.": [],
    }
    assert {text: licences_of(text) for text in expected} == expected


def test_licence_scan_of_odd_rows(spark):
    notice = licenses.SENTENCES["mit-line"]
    texts = [None, "", " \n\n ", notice, f"{notice}\n{notice}", f"{'Some words. ' * 50_000}{notice}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r["id"]: (r["f"]["n_sentences"], [tuple(x) for x in r["f"]["licences"]])
             for r in rows.select("id", licenses.scan(rows["text"]).alias("f")).collect()}
    assert found == {0: (0, []), 1: (0, []), 2: (0, []), 3: (1, [("MIT", 0, 0)]), 4: (2, [("MIT", 0, 0), ("MIT", 1, 1)]),
                     5: (50_001, [("MIT", 50_000, 50_000)])}
    assert rows.limit(0).select(licenses.scan(rows["text"])).count() == 0


def test_other_common_licences():
    gnu = ("This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any "
           "later version.")
    expected = {
        gnu.format("program", "", "2"): "GPL-2.0-or-later", gnu.format("program", "", "3"): "GPL-3.0-or-later",
        gnu.format("library", "Lesser ", "2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero ", "3"): "AGPL-3.0-or-later",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "This is free and unencumbered software released into the public domain.\n\nAnyone": "Unlicense",
        "// SPDX-License-Identifier: GPL-2.0\nint x;": "GPL-2.0-only", "# SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
        "SPDX-License-Identifier: CC0-1.0": "CC0-1.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    }
    assert {text: licences_of(text) for text in expected} == {text: [x] for text, x in expected.items()}


def test_fingerprints_and_neighbours(spark):
    texts = [*ODD, *["common words here"] * 3]
    docs = frame(spark, texts)
    placed = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(docs, "doc_id", ["text"]).collect()}
    assert placed == {i: texts[i - 1] for i in range(len(texts))}
    terms = fingerprints.lexicon(docs, max_share=1.0)
    rows = [r["f"] for r in docs.select("doc_id", fingerprints.fingerprint(
        F.coalesce("text", F.lit("")), terms).alias("f")).orderBy("doc_id").collect()]
    assert rows[-1] == rows[-2] == rows[-3] != rows[0] and {len(r) for r in rows} == {4 * fingerprints.LEXICONS}
    assert fingerprints.with_next(docs.limit(0), "doc_id", ["text"]).count() == 0
    assert fingerprints.with_next(docs.limit(1), "doc_id", ["text"]).first()["next_text"] == texts[0]


def test_copies_keep_their_terms_in_the_lexicon(spark):
    texts = [f"topic{i} topic{i + 1} topic{i + 2}" for i in range(30)]
    terms = fingerprints.lexicon(frame(spark, texts))
    assert len(terms) == 32
    assert fingerprints.lexicon(frame(spark, [*texts, *[texts[7]] * 20])) == terms


def test_surrogates_keep_kind_and_identity(spark):
    # All personal data here is made up for the test.
    texts = ["Write to ann.lee7@mail.org or +1 (415) 555-0101.", "ANN.LEE7@MAIL.ORG called 415-555-0199",
             "Frau Anna Schmidt met Mr Jones at 8.8.4.4; again Frau Anna Schmidt", "card 4111 1111 1111 1111 and 4111111111111111",
             "Госпожа Иванова и Господин Петр Кузнецов", None, "", "version 2.0 and 12 eggs", "x" * 3000]
    rows = {r["doc_id"]: (r["text"], r["_replaced"]) for r in
            surrogates.replace_entities(frame(spark, texts), "test").collect()}
    assert [rows[i] for i in (5, 6, 7, 8)] == [(t, 0) for t in texts[5:]]
    first, second = re.findall(r"\S+@\S+", rows[0][0])[0], re.findall(r"\S+@\S+", rows[1][0])[0]
    assert first.lower() == second.lower() and "ann" not in first
    names = re.findall(r"Frau (\w+ [\w-]+)", rows[2][0])
    assert names[0] == names[1] and names[0].split()[0].endswith("a") and "Anna" not in names[0]
    assert re.search(r"10\.\d+\.\d+\.\d+", rows[2][0])
    spaced, plain = re.search(r"card (.{19}) and (\d{16})$", rows[3][0]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert re.fullmatch(r"Госпожа [А-я-]+ и Господин [А-я]+ [А-я-]+", rows[4][0])


# All numbers and addresses are made up for the test.
@pytest.mark.parametrize("kind, found", [
    ("international", ["+33 1 23 45 67 89", "+49 30 1234567", "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958",
                       "+33123456789", "0033 1 23 45 67 89", "+7 495 123-45-67"]),
    ("national", ["06 12 34 56 78", "0612345678", "030 1234567", "(0171) 234 5678", "030/1234567", "020 7946 0958",
                  "612 345 678", "91 234 56 78", "8 (495) 123-45-67"]),
    ("address", ["2001:db8:85a3:0:0:8a2e:370:7334", "fe80::1ff:fe23:4567:890a", "2001:DB8::1"]),
    ("identity", ["123-45-6789", "AB 12 34 56 C", "12345678Z", "X1234567L"]),
])
def test_surrogates_of_numbers(spark, kind, found):
    rows = surrogates.replace_entities(frame(spark, [f"Call {x}, or 12 others." for x in found]), "test").collect()
    for row in rows:
        old = found[row["doc_id"]]
        new = re.fullmatch(r"Call (.+), or 12 others\.", row["text"])[1]
        assert row["_replaced"] == 1 and new != old, old
        if kind != "address":
            assert re.sub(r"\d", "0", new).upper() == re.sub(r"\d", "0", old) or kind == "identity", (old, new)


def test_surrogates_leave_other_numbers(spark):
    texts = ["on 01.02.2023 12 people", "05-06-2021", "at 12:30:45", "std::cout << a::b", "3.0123456789", "1 612 345 678 stars",
             "pages 100-200", "in 2019 2020 2021", "0.5 to 0.75"]
    assert [r["text"] for r in surrogates.replace_entities(frame(spark, texts), "test").orderBy("doc_id").collect()] == texts
    # The same made-up number in two groupings.
    same = surrogates.replace_entities(frame(spark, ["+33 1 23 45 67 89", "+33123456789"]), "test").collect()
    assert len({re.sub(r"\D", "", r["text"]) for r in same}) == 1


def test_different_entities_differ_and_one_person_keeps_a_name(spark):
    # All personal data here is made up for the test.
    texts = ["ann@my-site.org", "ann@mysite.org", "an.n@mysite.org", "Mrs Anna Lee", "Ms Anna Lee", "Mrs Lee", "Mr Lee", "Dr Anna Lee",
             "M. Dupont", "Mr Anna Lee"]
    docs = frame(spark, texts).selectExpr("*", "1 AS _draws", "2 AS row", "3 AS draws")
    found = surrogates.replace_entities(docs, "test").orderBy("doc_id").collect()
    assert {(r["_draws"], r["row"], r["draws"], r["_replaced"]) for r in found} == {(1, 2, 3, 1)}
    new = [r["text"] for r in found]
    assert len(set(new)) == len(new)
    mail, people = new[:3], [n.split(" ") for n in new[3:]]
    assert len({m.lower() for m in mail}) == 3
    assert people[0][1:] == people[1][1:] == people[4][1:] and {p[-1] for p in people[:5]} == {people[0][-1]}
    assert people[6][1] != people[0][1] and people[5] != ["M.", "Dupont"]


def test_more_entities_than_short_surrogates(spark, monkeypatch):
    # Made-up addresses with one letter before the @: their first surrogates collide often.
    monkeypatch.setattr(surrogates, "SYLLABLES", 1)
    texts = [f"_@d{i}.com" for i in range(3000)] + [f"Mr {a}{b}{c}" for a in "ABCDEFGH" for b in "aeiouy" for c in "bcdfgh"]
    new = [r["text"] for r in surrogates.replace_entities(frame(spark, texts), "test").collect()]
    assert len(set(new)) == len(texts) and not set(new) & set(texts)
    assert surrogates.replace_entities(frame(spark, []), "test").count() == 0


def test_surrogates_of_many_names_stay_distinct(spark):
    names = [f"Mr {a}{b}son" for a in "ABCDEFGHIJ" for b in "aeiouy"]
    rows = surrogates.replace_entities(frame(spark, names), "test").collect()
    assert len({r["text"] for r in rows}) == len(names) and not {r["text"] for r in rows} & set(names)


def test_languages_are_learned_from_any_part_of_a_text(spark):
    part = lambda text, place: f"{text}{place} ".translate(str.maketrans("0123456789", "abcdefghij")).rjust(20, "x")
    texts = [("en", "".join(part(f"{i:03}y", place) for place in range(10))) for i in range(100)]
    learned = language_id.learn(spark.createDataFrame(texts, "lang string, text string"), chars_per_row=20).samples[0].decode()
    places = Counter(re.findall(r"y([a-j])\b", learned))
    assert sum(places.values()) == 100 and len(places) == 10
