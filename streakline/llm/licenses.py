"""Licence recognition by sentences.

Texts are cut into sentences, each normalised and looked up among known licence sentences. The
identifiers found, in order of appearance, are matched against licence rules: sequences of
identifiers, tried in the order given, so that a whole licence text wins over a part of it.

Known sentences may leave a place open for the owner's name. Statements such as "This code is released
under the MIT License." are normalised to one opening, so one known sentence stands for all of them.

Defined results: null and empty texts have no sentences and no licences. Licences that occur
several times are reported each time. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.tables import documents

# GNU licences: (identifier, name, versions).
GNU = (
    ("GPL", "General Public License", ("2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("AGPL", "Affero General Public License", ("3",)),
)


def _gnu_notices() -> dict[str, tuple[str, str]]:
    """(licence, sentence) of the usual notices of the GNU licences, by identifier."""
    found = {}
    for short, name, versions in GNU:
        for version in versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            for thing in ("program", "library", "software", "file"):
                start = (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the "
                         f"GNU {name}")
                by = "as published by the Free Software Foundation"
                later = "of the License, or (at your option) any later version."
                sentences = [("or-later", f"{start} {by}, either version {version} {later}"),
                             ("or-later", f"{start} {by}, version {version} {later}"),
                             ("only", f"{start} {by}, version {version} of the License."),
                             ("only", f"{start} {by}, version {version}."),
                             ("only", f"{start} version {version} {by}."),
                             ("only", f"{start}, version {version}, {by}.")]
                found |= {f"{licence}-{name.split()[0]}-{thing}-{i}".lower(): (f"{licence}-{kind}", sentence)
                          for i, (kind, sentence) in enumerate(sentences)}
            for i, start in enumerate(("This work is licensed", "Licensed", "Released")):
                for j, tail in enumerate((f", version {version}.", f" v{version}.")):
                    found[f"{licence}-{name.split()[0]}-line-{i}-{j}".lower()] = (
                        f"{licence}-only", f"{start} under the GNU {name}{tail}")
    return found


GNU_NOTICES = _gnu_notices()
SPDX = ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.0-only", "LGPL-2.0-or-later", "LGPL-2.1-only",
        "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0",
        "Unlicense", "CC0-1.0", "BSD-2-Clause", "ISC")
# Older identifiers of the GNU licences, which mean the "only" and "or-later" ones.
OLD_SPDX = {f"{x}{plus}": f"{x}-{kind}" for x in ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
            for plus, kind in (("", "only"), ("+", "or-later"))}
STATED = {f"spdx-{x.lower()}": (OLD_SPDX.get(x, x), f"SPDX-License-Identifier: {x}") for x in (*SPDX, *OLD_SPDX)}
# Known sentences by identifier.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 'including without limitation the rights to use, copy, modify, merge, publish, distribute, '
                 'sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
                 'furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission.",
    "apache-line": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                     'except in compliance with the License.',
    "mit-line": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "gpl3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                  "License, or (at your option) any later version.",
    "cc-by-nc4-line": "Licensed under CC BY-NC 4.0.",
    "cc-by4-line": "Licensed under CC BY 4.0.",
    "cc-by-sa4-line": "Licensed under CC BY-SA 4.0.",
    "spdx-mit": "SPDX-License-Identifier: MIT",
    "spdx-apache": "SPDX-License-Identifier: Apache-2.0",
    "spdx-gpl3": "SPDX-License-Identifier: GPL-3.0-only",
    "spdx-bsd3": "SPDX-License-Identifier: BSD-3-Clause",
    # Sentences that only the full texts hold. The notices that follow in their appendices belong to them.
    "gpl2-text": "This General Public License applies to most of the Free Software Foundation's software and to any other "
                 "program whose authors commit to using it.",
    "gpl3-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "lgpl21-text": "This license, the Lesser General Public License, applies to some specially designated software "
                   "packages--typically libraries--of the Free Software Foundation and other authors who decide to use it.",
    "lgpl3-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
                  "of the GNU General Public License, supplemented by the additional permissions listed below.",
    "agpl3-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
                  "specifically designed to ensure cooperation with the community in the case of network server software.",
    # A sentence ends after "v.", but only version 2.0 speaks of a Source Code Form.
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl2-line": "Licensed under the Mozilla Public License, version 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
                'Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original '
                'work of authorship and/or a database (each, a "Work").',
    "cc0-waiver": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                  "rights to this software to the public domain worldwide.",
    "cc0-line": "Licensed under CC0 1.0.",
    **{name: sentence for name, (_, sentence) in (GNU_NOTICES | STATED).items()},
}
# Known sentences with an open place, written "...", for the names of owners.
OPEN_SENTENCES = (
    ("bsd-names", "Neither the name of ... may be used to endorse or promote products derived from this software without "
                  "specific prior written permission."),
    ("bsd-names", "Neither the names of ... may be used to endorse or promote products derived from this software without "
                  "specific prior written permission."),
    ("bsd-names", "The name of ... may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission."),
    ("bsd-names", "The names of ... may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission."),
)
# Licence rules in the order in which they are tried: (licence, its sentences in order).
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-or-later", ("gpl-notice",)),
    ("Apache-2.0", ("apache-line",)),
    ("MIT", ("mit-line",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-only", ("gpl3-line",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4-line",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4-line",)),
    ("CC-BY-4.0", ("cc-by4-line",)),
    ("MIT", ("spdx-mit",)),
    ("Apache-2.0", ("spdx-apache",)),
    ("GPL-3.0-only", ("spdx-gpl3",)),
    ("BSD-3-Clause", ("spdx-bsd3",)),
    ("GPL-2.0-only", ("gpl2-text", "gpl-2.0-general-program-0")),
    ("GPL-2.0-only", ("gpl2-text",)),
    ("GPL-3.0-only", ("gpl3-text", "gpl-notice")),
    ("GPL-3.0-only", ("gpl3-text",)),
    ("LGPL-2.1-only", ("lgpl21-text", "lgpl-2.1-lesser-library-0")),
    ("LGPL-2.1-only", ("lgpl21-text",)),
    ("LGPL-3.0-only", ("lgpl3-text",)),
    ("AGPL-3.0-only", ("agpl3-text", "agpl-3.0-affero-program-0")),
    ("AGPL-3.0-only", ("agpl3-text",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-2.0", ("mpl2-line",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-text",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-line",)),
    *((licence, (name,)) for name, (licence, _) in (GNU_NOTICES | STATED).items()),
)
# A sentence also ends before a list number and at a line that is blank but for comment marks.
# It doesn't end at an owner's "Inc." before "nor the names of its contributors", or at the initial in "the name of A. Author".
SENTENCE_END = re.compile(r"\n[\s*#/;%-]*(?:\(?\d{1,2}[.)]|\(?[a-z]\)|•)[ \t]+|(?<=[.!?])(?<!\bname of [A-Z]\.)\s+(?!\s|[*#/;%-]+\s+nor\b|nor\b)|\n[\s*#/;%-]*\n"
                          r"|(?<=:)\n(?=[ \t]*-[ \t])")
# A plus sign tells "or later" identifiers from others.
WORD = re.compile(r"\w+\+?")
# Openings that all say "licensed under", with up to three words for the thing licensed.
OPENING = re.compile(r"(?:th(?:is|e|ese) (?:\w+ ){1,3}?(?:is|are) )?(?:licensed|released|distributed|published|(?:made )?available) "
                     r"under (?:the terms of )?(?:the )?")
FOUND = "n_sentences long, licences array<struct<licence:string,first_sentence:long,last_sentence:long>>"


def normalise(sentence: str) -> str:
    words = " ".join(WORD.findall(sentence.lower())).replace("licence", "license")
    opening = OPENING.match(words)
    return f"licensed under {words[opening.end():]}" if opening else words


def known_sentences(sentences: dict[str, str] = SENTENCES) -> dict[str, str]:
    """Identifiers by normalised sentence; of equal sentences, the first names it."""
    return {normalise(s): name for name, s in reversed(sentences.items())}


def open_places(sentences: tuple = OPEN_SENTENCES) -> list[tuple[str, str, str]]:
    """(words before the open place, words after it, identifier) of each sentence."""
    return [(f"{normalise(before)} ", f" {normalise(after)}", name)
            for name, sentence in sentences for before, after in [sentence.split("...")]]


def identify(sentence: str, known: dict[str, str], places: list[tuple[str, str, str]]) -> str | None:
    """The identifier of a normalised sentence; at least one word fills an open place."""
    return known.get(sentence) or next((name for before, after, name in places if sentence.startswith(before)
                                        and sentence.endswith(after) and len(sentence) > len(before) + len(after)), None)


def recognise(sentences: list[str], known: dict[str, str], places: list | None = None) -> list[tuple[int, str]]:
    """(sentence number, identifier) of every known sentence.

    A sentence may run over several lines; if it isn't known as a whole, its lines are looked
    up one by one, since headings and list items end without a full stop.
    """
    places = open_places() if places is None else places
    found = []
    for i, sentence in enumerate(sentences):
        name = identify(normalise(sentence), known, places)
        if name:
            found.append((i, name))
        elif "\n" in sentence:
            names = [identify(normalise(line), known, places) for line in sentence.split("\n")]
            found += [(i, name) for name in names if name]
    return found


def match_rules(found: list[tuple[int, str]], rules: tuple = RULES) -> list[dict]:
    """Licences whose identifiers follow each other in `found`; each sentence counts once."""
    names = [name for _, name in found]
    matches, i = [], 0
    while i < len(names):
        rule = next(((lic, len(seq)) for lic, seq in rules if tuple(names[i:i + len(seq)]) == seq), None)
        if rule:
            matches.append({"licence": rule[0], "first_sentence": found[i][0],
                            "last_sentence": found[i + rule[1] - 1][0]})
        i += rule[1] if rule else 1
    return matches


def scan(text: Column, sentences: dict[str, str] | None = None, rules: tuple = RULES,
         open_sentences: tuple = OPEN_SENTENCES) -> Column:
    """A struct (n_sentences, licences) for each text."""
    known, places = known_sentences(sentences or SENTENCES), open_places(open_sentences)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            cut = [[s for s in SENTENCE_END.split(t or "") if s.strip()] for t in texts]
            yield pd.DataFrame({"n_sentences": [len(x) for x in cut],
                                "licences": [match_rules(recognise(x, known, places), rules) for x in cut]})

    return find(text)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document states, in order of appearance."""
    docs = documents(spark, source_dir)
    return docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")
