import textwrap
from collections import defaultdict

from pyspark.sql import functions as F

from cellwright.llm import mixing
from cellwright.llm.licenses import LICENCES, SENTENCES, find_licences
from cellwright.llm.line_dedup import drop_shared_lines
from cellwright.llm.mixing import mix_documents, probability, rake, tempered_targets


def long_passages(text):
    """Places and lines of each long line, and of each short one with neighbours after or before it."""
    lines = [(i, b) for i, line in enumerate((text or "").split("\n")) if (b := line.strip(" \t\n\x0b\x0c\r"))]
    for at in range(len(lines)):
        ways = (lines[at:end] for end in range(at + 1, len(lines) + 1)), (lines[start:at + 1] for start in range(at, -1, -1))
        for way in ways:
            if found := next((w for w in way if sum(len(b.encode()) for _, b in w) >= 30), None):
                yield {i for i, _ in found}, tuple(b for _, b in found)


def without_shared(rows, limit):
    sites, keeper = defaultdict(set), {}
    for key, site, text in rows:
        for _, passage in long_passages(text):
            sites[passage].add(site)
            if key is not None:
                keeper[passage] = min(key, keeper.get(passage, key))

    def kept(key, text):
        gone = set().union(*(places for places, p in long_passages(text)
                             if len(sites[p] - {None}) >= limit and keeper.get(p) not in (None, key)))
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return sorted((str(key), text if text is None else kept(key, text)) for key, site, text in rows)


def test_shared_lines_stay_in_one_document(documents, odd_documents):
    for table in (documents, odd_documents):
        rows = [(r.doc_id, r.source, r.text) for r in table.collect()]
        got = drop_shared_lines(table, min_sites=3)
        assert got.columns == [*table.columns, "removed_lines"]
        assert sorted((str(r.doc_id), r.text) for r in got.collect()) == without_shared(rows, 3)
    assert drop_shared_lines(odd_documents.limit(0)).count() == 0


def test_near_the_limit_sites_are_counted_exactly(spark):
    rows = [(100 * n + i, f"This line is on {n} different sites\nown {n} {i}", f"site{i}") for n in range(96, 105) for i in range(n)]
    got = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=100)
    removed = {r.n for r in got.where("removed_lines > 0").select(F.floor(F.col("doc_id") / 100).alias("n")).distinct().collect()}
    assert got.agg(F.sum("removed_lines")).first()[0] == sum(n - 1 for n in range(100, 105)) and len(removed) >= 5


def test_clean_documents_stay_unchanged_as_the_table_grows(spark):
    # Documents made up for the test: short lines shared by chance or, in a menu, as a block.
    for n in (30, 3000):
        clean = [(i, f"The end.\nDocument {i} has a long line of its own\n}}\n\n}}\nOf.", f"site{i % 20}") for i in range(n)]
        menu = [(n + i, f"Home\nAbout this site\n\nContact\nTerms of use\nText {i}", f"site{i}") for i in range(4)]
        got = drop_shared_lines(spark.createDataFrame(clean + menu, "doc_id long, text string, source string"))
        assert got.where((F.col("doc_id") < n) & (F.col("removed_lines") > 0)).count() == 0
        assert [r.text for r in got.where(F.col("doc_id") > n).orderBy("doc_id").collect()] == [
            f"\nText {i}" for i in range(1, 4)]


def test_raking_meets_all_margins():
    cells = {(a, b): float(3 * i + j + 1) for i, a in enumerate("xyz") for j, b in enumerate("pq")}
    targets = [{"x": 0.5, "y": 0.3, "z": 0.2}, {"p": 0.4, "q": 0.6}]
    factors = rake(cells, targets, keep=0.15)
    raked = {c: n * probability(factors, c) for c, n in cells.items()}
    assert abs(sum(raked.values()) / sum(cells.values()) - 0.15) < 1e-6
    for d, target in enumerate(targets):
        for name, share in target.items():
            assert abs(sum(n for c, n in raked.items() if c[d] == name) / sum(raked.values()) - share) < 1e-6


def test_a_rare_category_is_kept_whole_and_the_others_make_up_for_it():
    cells = {("rare",): 1.0, ("*",): 999.0}
    factors = rake(cells, [{"rare": 0.3, "*": 0.7}], keep=0.8)
    assert probability(factors, ("rare",)) == 1 and abs(probability(factors, ("*",)) - 799 / 999) < 1e-6


def test_sample_meets_target_shares(spark):
    docs = spark.range(60_000).selectExpr("id doc_id", "if(id % 3 = 0, 'big', concat('s', id % 7)) source",
                                          "if(id % 5 < 3, 'en', null) lang", "id % 11 + 1 tokens")
    got = mix_documents(docs, {"source": {"big": 0.2}, "lang": {"en": 0.5}}, keep=0.6).cache()
    total = got.agg(F.sum("tokens")).first()[0]
    for name, share in ((F.col("source") == "big", 0.2), (F.col("lang") == "en", 0.5)):
        assert abs(got.where(name).agg(F.sum("tokens")).first()[0] / total - share) < 0.02
    assert abs(total / docs.agg(F.sum("tokens")).first()[0] - 0.6) < 0.02
    assert mix_documents(docs.limit(0), {"lang": {"en": 1.0}}).count() == 0


def test_tempered_targets(spark):
    rows = [("a", 900), ("b", 99), (None, 1)]
    got = tempered_targets(spark.createDataFrame(rows, "site string, tokens long"), ["site"], exponent=0.5)["site"]
    powers = {"a": 0.9 ** 0.5, "b": 0.099 ** 0.5, "*": 0.001 ** 0.5}
    assert all(abs(got[c] - p / sum(powers.values())) < 1e-9 for c, p in powers.items())


def test_every_value_has_its_own_target(spark):
    docs = spark.range(150).selectExpr("concat('s', id) source", "id + 1 tokens")
    listed = tempered_targets(docs, ["source"])["source"]
    assert len(listed) == 150 and abs(listed["s99"] / listed["s9"] - 10 ** 0.7) < 1e-9


def test_tables_of_targets_give_the_same_sample(spark, monkeypatch):
    rows = [(i, f"s{i % 7}", "en" if i % 4 else None, 1 + i % 7) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    chances = {r.doc_id: r.probability for r in mix_documents(
        docs, tempered_targets(docs, ["source", "lang"]), keep=0.5).collect()}
    monkeypatch.setattr(mixing, "MOST_LISTED", 5)
    tables = tempered_targets(docs, ["source", "lang"])
    assert not isinstance(tables["source"], dict) and isinstance(tables["lang"], dict)
    same = {r.doc_id: r.probability for r in mix_documents(docs, tables, keep=0.5).collect()}
    assert same.keys() == chances.keys() and all(abs(same[k] - p) < 1e-4 for k, p in chances.items())


def test_mixing_odd_rows(odd_documents):
    table = odd_documents.withColumn("tokens", F.when(F.col("doc_id") != 4, F.length("text")))
    got = mix_documents(table, {"lang": {"en": 0.5}, "source": {"a": 0.5, "absent": 0.2}})
    assert got.columns == [*table.columns, "probability"] and got.count() <= table.count()


def test_licences_by_ordered_sentences(spark, odd_documents):
    full = lambda *names: "\n\n".join(SENTENCES[n] for n in names)
    texts = {
        "Notes. | x |\nLicensed under CC BY-NC 4.0.\nMore": ["CC-BY-NC-4.0"],
        "Copyright 2020 Someone.\n" + full("mit-grant", "mit-notice", "mit-warranty"): ["MIT"],
        full("bsd-grant", "bsd-source", "bsd-binary") + "\nThanks.": ["BSD-2-Clause"],
        full("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): ["BSD-3-Clause"],
        full("bsd-source", "bsd-grant"): [],
        full("apache-header").replace(" the ", "\nthe "): ["Apache-2.0"],
        "Released under the MIT License. Released under the MIT license!": ["MIT", "MIT"],
        "We like the MIT License.": [],
    }
    texts |= {full(*sequence): [name] for name, sequence in LICENCES}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in find_licences(table).collect():
        assert row.licences == texts[row.text], row.text
    assert all(r.licences == [] for r in find_licences(odd_documents).collect())
    assert find_licences(odd_documents.limit(0)).count() == 0


def test_licences_in_their_usual_layouts(spark):
    # Notices made up for the test from common layouts, with invented owners.
    bsd = ("Copyright (c) 2020, Example Org\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or "
           "without\nmodification, are permitted provided that the following conditions are met:\n\n{} Redistributions of source code "
           "must retain the above copyright notice,\n   this list of conditions and the following disclaimer.\n{} Redistributions in "
           "binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the "
           "documentation\n   and/or other materials provided with the distribution.\n")
    names = ("{} Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
             "   this software without specific prior written permission.\n")
    gnu = ("/*\n * This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}\n * License{} as "
           "published by the Free Software Foundation{}.\n */\nint x;")
    later = "; either\n * version {} of the License, or (at your option) any later version"
    texts = {
        bsd.format("(a)", "(b)"): ["BSD-2-Clause"],
        bsd.format("1.", "2.") + names.format("3.", "Example Org"): ["BSD-3-Clause"],
        bsd.format("a)", "b)") + names.format("c)", "Example Inc."): ["BSD-3-Clause"],
        bsd.format("*", "*") + "* The name of the author may not be used to endorse or promote products\n  derived from this software "
        "without specific prior written permission.": ["BSD-3-Clause"],
        gnu.format("program", "General Public", "", later.format(2)): ["GPL-2.0-or-later"],
        gnu.format("program", "General Public", " version 2", ""): ["GPL-2.0-only"],
        gnu.format("library", "Lesser General Public", "", later.format("2.1")): ["LGPL-2.1-or-later"],
        gnu.format("program", "Affero General Public", "", later.format(3)): ["AGPL-3.0-or-later"],
        "// SPDX-License-Identifier: GPL-2.0-only\n#include <x.h>": ["GPL-2.0-only"],
        "# SPDX-License-Identifier: Apache-2.0\nimport x": ["Apache-2.0"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0\nimport x": [],
        "/* SPDX-License-Identifier: EPL-2.0 */": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.": ["Unlicense"],
        "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to this software "
        "to the public domain\nworldwide. More.": ["CC0-1.0"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is "
        "available at https://www.eclipse.org/legal/epl-2.0/\n\nContributors: none": ["EPL-2.0"],
    }
    for row in find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert row.licences == texts[row.text], row.text


def test_wrapped_licences_below_a_copyright_line(spark):
    # Licence files and source headers made up for the test.
    def laid_out(names, mark, gap, head="Copyright (c) 2024 Jane Doe"):
        paragraphs = [head, *[textwrap.fill(SENTENCES[n], 70) for n in names]]
        return "\n".join((mark + line).rstrip() for line in gap.join(paragraphs).split("\n")) + "\n"

    known = {"MIT": ("mit-grant", "mit-notice", "mit-warranty"), "ISC": ("isc-grant",),
             "BSD-2-Clause": ("bsd-grant", "bsd-source", "bsd-binary"),
             "BSD-3-Clause": ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"),
             "Apache-2.0": ("apache-header", "apache-copy"), "GPL-3.0-or-later": ("gpl-redistribute",)}
    texts = {laid_out(names, mark, gap): [name] for name, names in known.items()
             for mark in ("", "# ", " * ", "// ") for gap in ("\n\n", "\n", "\n\n\n")}
    texts["/*\n * Licensed under the MIT License.\n */\n"] = ["MIT"]
    texts["Jane Doe\n\nLicensed under CC BY 4.0\n"] = ["CC-BY-4.0"]
    for row in find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert row.licences == texts[row.text], row.text


def test_reserved_rights_count_unless_a_licence_follows(spark):
    bsd = "\n".join(SENTENCES[n] for n in ("bsd-grant", "bsd-source", "bsd-binary"))
    texts = {"Some notes\nAll rights reserved.\nMore notes": ["All-Rights-Reserved"],
             "Copyright (c) 2024 Jane Doe\nAll rights reserved.\n\n" + bsd: ["BSD-2-Clause"],
             "Released under the MIT License.\nAll Rights Reserved.": ["MIT", "All-Rights-Reserved"]}
    for row in find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert row.licences == texts[row.text], row.text
