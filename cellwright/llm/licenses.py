"""Recognise licences by the order of their known sentences."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.json import let
from cellwright.llm.tables import ascii_lower, boxed, unboxed, whole_text

# Known licence sentences by identifier, in their published wording.
SENTENCES: dict[str, str] = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-redistribute": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "isc-older": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "cc0-waiver": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}

# Licence rules in order: the first whose sentences follow each other wins.
LICENCES: list[tuple[str, tuple[str, ...]]] = [
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-older",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-only", ("gpl3-work",)),
    ("GPL-3.0-or-later", ("gpl-redistribute",)),
    ("MPL-2.0", ("mpl2-form",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense",)),
    ("All-Rights-Reserved", ("reserved",)),
]

# GNU licences by full name and version, with their identifier.
GNU = {("General Public License", "2"): "GPL-2.0", ("General Public License", "3"): "GPL-3.0",
       ("Lesser General Public License", "2.1"): "LGPL-2.1", ("Lesser General Public License", "3"): "LGPL-3.0",
       ("Affero General Public License", "3"): "AGPL-3.0"}
TERMS = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}"

# Their notices differ in what they cover and in whether later versions are allowed.
for (title, version), name in GNU.items():
    for work in ("program", "library", "software", "file"):
        for terms, wording in {
                "or-later": f"{title} as published by the Free Software Foundation, either version {version} "
                            "of the License, or (at your option) any later version.",
                "only": f"{title} version {version} as published by the Free Software Foundation.",
                "only-dated": f"{title} as published by the Free Software Foundation, version {version}.",
                "only-stated": f"{title} as published by the Free Software Foundation; version {version} of the License."}.items():
            sentence = f"{name}-{terms}-{work}"
            if sentence != "GPL-3.0-or-later-program":  # listed above
                SENTENCES[sentence] = TERMS.format(work, wording)
                LICENCES.append((f"{name}-{'or-later' if terms == 'or-later' else 'only'}", (sentence,)))

for version, place in {"2.0": "Eclipse Public License 2.0 which is available at {}://www.eclipse.org/legal/epl-2.0",
                       "1.0": "Eclipse Public License v1.0 which accompanies this distribution, and is available at "
                              "{}://www.eclipse.org/legal/epl-v10.html"}.items():
    for scheme in ("http", "https"):
        SENTENCES[f"epl-{version}-{scheme}"] = ("This program and the accompanying materials are made available "
                                                "under the terms of the " + place.format(scheme))
        LICENCES.append((f"EPL-{version}", (f"epl-{version}-{scheme}",)))

# Tags in source files name one licence by its identifier.
for name in sorted({name for name, _ in LICENCES} - {"All-Rights-Reserved"} | {
        f"{name}-{terms}" for name in GNU.values() for terms in ("only", "or-later")}):
    SENTENCES[f"tag-{name}"] = f"SPDX-License-Identifier: {name}"
    LICENCES.append((name, (f"tag-{name}",)))

# The BSD sentence on names has the owner's name in it, so these words identify it.
NAMES_CLAUSE = "be used to endorse or promote products derived from this software"

# A line break inside a sentence is ordinary white space, but one line of a longer run
# may also hold a whole notice, so a sentence is looked up whole and then line by line.
# Titles and copyright lines often lack a full stop: a sentence also ends at a line without
# letters and digits (blank, or only comment marks) and before a line that opens a known one.
OPENINGS = "|".join(sorted({r"\s+".join(map(re.escape, s.split()[:3])) for s in SENTENCES.values()}))
SENTENCE_END = (r"(?<=[.!?])\s+|(?<=:)[ \t]*\n\s*|\n[^\p{L}\p{N}]*\n"
                rf"|\n(?=[^\p{{L}}\p{{N}}\n]*+(?:{OPENINGS}))")
FIRST_CODE = 0xE000  # private-use characters stand for the identifiers


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with one space between words; a list mark such as ``(a)`` in front goes."""
    return F.trim(F.regexp_replace(ascii_lower(sentence), r"^[^\p{L}\p{N}]*[a-z0-9]{1,2}\)|[^\p{L}\p{N}]+", " "))


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licences``: the licences a text states, in order of appearance, repeats included.

    The known sentences of a text form a sequence of identifiers; the ordered rules
    are matched against it from left to right, each sentence counting once. Unknown
    sentences in between (names, years) do not break a sequence. Reserved rights count
    unless a licence follows as the next known sentence: the line then belongs to its
    copyright notice. Tags that combine licences are not read. Null and empty texts have an empty list. An input column
    ``licences`` is replaced.
    """
    codes = {re.sub(r"[\W_]+", " ", sentence.lower()).strip(): chr(FIRST_CODE + i)
             for i, sentence in enumerate(SENTENCES.values())}
    code_of = dict(zip(SENTENCES, codes.values()))
    rules = {"".join(code_of[s] for s in sequence): name for name, sequence in LICENCES}
    literal = lambda table: F.create_map(*[F.lit(x) for pair in table.items() for x in pair])

    def code(sentence: Column) -> Column:
        return let(normalised(sentence), lambda s: F.when(
            s.isin(list(codes)), F.element_at(literal(codes), s))
            .when(s.contains(NAMES_CLAUSE), code_of["bsd-names"]).otherwise(""))

    def codes_in(sentence: Column) -> Column:
        return let(code(sentence), lambda whole: F.when((whole != "") | ~F.contains(sentence, F.lit("\n")), whole)
                   .otherwise(F.array_join(F.transform(F.split(sentence, "\n"), code), "")))

    sentences = F.split(whole_text(F.col("row")[text]), SENTENCE_END)
    sequence = F.array_join(F.transform(sentences, codes_in), "")
    reserved = code_of["reserved"]
    granted = "|".join(r for r in rules if r != reserved)
    matches = F.regexp_extract_all(sequence, F.lit(f"{granted}|{reserved}(?!{reserved}*+(?:{granted}))"), F.lit(0))
    return unboxed(boxed(docs), licences=F.transform(
        matches, lambda m: F.element_at(literal(rules), m)))
