"""Each operator on small rows with nulls, empty texts, repeated rows and extra columns."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlake.llm import (decontaminate, language, licenses, near_dedup, packing, quality, shards,
                            substrings, token_files, url_filter)
from marketlake.llm.tokens import token_ids, tokenizer_path

random.seed(5)
WORDS = [f"w{k}" for k in range(4000)]
SHARED = " ".join(random.choices(WORDS, k=40))
LONG = " ".join(random.choices(WORDS, k=30_000))


def text(n):
    return " ".join(random.choices(WORDS, k=n))


BASE = text(200)
ROWS = [(1, BASE, "x"), (2, BASE.replace(" ", "  ").upper(), "x"), (3, BASE + " more", "x"),
        (4, text(60) + "\n" + SHARED, "x"), (5, SHARED + "\n" + text(60), "x"), (5, "a b", "x"),
        (6, None, "x"), (7, "", "x"), (8, " \n ", None), (9, "one two", "x"), (9, "one two", "x"),
        (None, text(30), "x"), (10, LONG, "x")]
# Extra columns bear the names of results and of columns used inside.
SCHEMA = "doc_id long, text string, node string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    out = [(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()]
    assert len(out) == len(ROWS)
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (6, 6, True), (None, None, True)} <= set(out)
    assert out.count((9, 9, True)) == 2
    kept = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 4, 5, 5, 9, 10]
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("settled_windows", [50, 8_000_000])
def test_repeated_passages_against_brute_force(docs, empty, monkeypatch, settled_windows):
    monkeypatch.setattr(substrings, "SETTLED_WINDOWS", settled_windows)
    order = lambda i: (i is None, i or 0)
    first = {}
    for doc, t, _ in ROWS:
        words = (t or "").split()
        for k in range(len(words) - 12):
            key = tuple(words[k:k + 13])
            first[key] = min(first.get(key, doc), doc, key=order)
    want = []
    for doc, t, _ in ROWS:
        words, gone = (t or "").split(), set()
        for k in range(len(words) - 12):
            if order(first[tuple(words[k:k + 13])]) < order(doc):
                gone |= set(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        want.append((doc or 0, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    out = substrings.remove_repeats(docs)
    assert out.columns == ["doc_id", "text", "node", "n_words", "n_removed", "kept_sha256"]
    assert sorted(want) == sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept_sha256)
                                  for r in out.collect())
    assert substrings.remove_repeats(empty).count() == 0


def test_benchmark_passages_with_edits(spark, docs, empty):
    passage = SHARED[:150]
    edited = "Intro words. " + passage[:40] + "q" + passage[42:90].upper() + passage[90:] + " the end"
    rows = spark.createDataFrame([*ROWS, (20, edited, "x")], SCHEMA)
    items = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "tiny")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(rows, items).collect()}
    assert found == {(4, 7), (5, 7), (20, 7)}
    assert decontaminate.drop_contaminated(rows, items).count() == len(ROWS) + 1 - 3
    assert decontaminate.contaminated(empty, items).count() == 0
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_benchmark_passages_in_parts_of_long_texts():
    passage = SHARED[:150].encode()
    block = decontaminate.Passages([7], [passage], 0.05)
    long = decontaminate.plain(LONG)
    for at in (0, decontaminate.PART_BYTES - 70, decontaminate.PART_BYTES + 1, len(long)):
        assert list(block.find(long[:at] + passage + long[at:])) == [(7, at, 0)]
    assert list(block.find(long)) == [] and list(block.find(b"")) == []


def test_language_spans(spark, empty):
    english, spanish = "the house is with the other things", "los perros estaban jugando ayer"
    rows = [(k, " ".join(random.sample(t.split(), 5)), lang)
            for k in range(60) for t, lang in ((english, "en"), (spanish, "es"))]
    model = language.learn(spark.createDataFrame(rows, "sample long, text string, lang string"))
    tests = spark.createDataFrame([(english,), (f"{english}. {spanish}!",), (None,), ("12 %",)], "text string")
    out = [r.l for r in tests.select(language.identify(tests.text, model, 4.0).alias("l")).collect()]
    assert [r.lang for r in out] == ["en", "en", "und", "und"]
    assert [(s.first, s.words, s.lang) for s in out[1].spans] == [(0, 7, "en"), (7, 5, "es")]
    nothing = language.learn(empty.selectExpr("doc_id AS sample", "text", "node AS lang"))
    assert tests.select(language.identify(tests.text, nothing).alias("l")).first().l.lang == "und"


def test_packing_and_token_files(spark, docs, empty, scratch):
    path = tokenizer_path()
    whole = {(d or 0, t): ids for (d, t, _), ids in zip(ROWS, token_ids([r[1] for r in ROWS], path))}
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    for (_, t), ids in whole.items():
        assert ids.tolist() == plain.encode(t or "", add_special_tokens=False).ids + [2]
    out = packing.pack(docs, path).toPandas()
    assert out.length.sum() == sum(len(next(token_ids([r[1]], path))) for r in ROWS)
    placed = out.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all() and out.groupby("sequence_id").length.sum().max() <= 1024
    assert packing.pack(empty, path).count() == 0
    token_files.write_tokens(docs, str(scratch / "tokens"), path)
    back = token_files.read_tokens(spark, str(scratch / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in back] == sorted((r[0] for r in ROWS), key=lambda i: i or 0)
    assert [r.start for r in back] == np.cumsum([0] + [len(r.ids) for r in back])[:-1].tolist()


def test_shards(docs, empty):
    dims = {"doc_id": docs.doc_id, "length": docs.doc_id * 0}
    out = shards.shard(docs.where("doc_id < 10"), dims, target_bytes=1500).toPandas()
    assert len(out) == 11
    for _, slots in out.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert shards.shard(empty, {"doc_id": empty.doc_id}).count() == 0


def test_quality_counts_every_trusted_document(spark):
    known = spark.range(60_000).select(F.col("id").alias("doc_id"))
    folds = {r.fold: r["count"] for r in quality.trusted_ids(known.union(known)).groupBy("fold").count().collect()}
    assert folds.keys() == {0, 1} and sum(folds.values()) == 60_000


def test_quality_statistics(spark, docs, empty):
    rows = spark.createDataFrame([(1, "a b c\na b c\n\n\n x#|é a b c"), (2, None), (3, BASE)], "doc_id long, text string")
    out = {r.doc_id: r for r in quality.judge(rows, rows.where("doc_id = 3")).collect()}
    assert (out[1].n_words, out[1].word_chars, out[1].n_symbols, out[1].n_dup_lines,
            out[1].n_repeat_words) == (10, 13, 2, 1, 9)
    assert out[2].n_words == 0 and not out[2].kept and out[3].kept
    assert quality.judge(docs, docs.limit(0)).count() == len(ROWS)
    assert quality.judge(empty, empty).count() == 0


def test_licences(spark):
    # Invented texts around well-known licence sentences.
    rows = spark.createDataFrame([
        (1, "Some code.\nReleased under the MIT License."),
        (2, "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
            "file except in compliance with the License."),
        (3, "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted. 1. Redistributions of source code must retain the above copyright notice; "
            "2. Redistributions in binary form must reproduce the above copyright notice."),
        (4, "Nothing of the kind, only a driving license."), (5, None), (6, "")],
        "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licenses.find_licenses(rows).collect()} == {
        1: ["MIT"], 2: ["Apache-2.0"], 3: ["BSD-2-Clause"]}


def licences_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.find_licenses(rows).collect()}
    return [found.get(k) for k in range(len(texts))]


def test_gnu_notices(spark):
    notice = ("# This program is free software{} you can redistribute it and/or modify\n# it under the terms of "
              "the GNU {}General Public License as published by\n# the Free Software Foundation{} {}.\n#\n"
              "# It is distributed WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY.")
    later = "either version {} of the License, or\n# (at your option) any later version"
    assert licences_of(spark, [
        notice.format(":", "", ",", later.format(3)),
        notice.format(";", "", ";", later.format(2)),
        notice.format(";", "Lesser ", ";", later.format(2.1)),
        notice.format(";", "Library ", ";", later.format(2)),
        notice.format(":", "Lesser ", ",", later.format(3)),
        notice.format(":", "Affero ", ",", later.format(3)),
        notice.format(":", "", ",", "version 3 of the License"),
        notice.format(";", "", ";", "either version 2, or (at your option)\n# any later version"),
        "Distributed under the terms of version 2 of the GNU General Public License.",
        "Released under the GPLv2+ or the MIT License.",
    ]) == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["LGPL-2.1-or-later"], ["LGPL-2.0-or-later"],
           ["LGPL-3.0-or-later"], ["AGPL-3.0-or-later"], ["GPL-3.0"], ["GPL-2.0-or-later"], ["GPL-2.0"],
           ["GPL-2.0-or-later", "MIT"]]


def test_spdx_tags(spark):
    tags = {"MIT": ["MIT"], "Apache-2.0": ["Apache-2.0"], "BSD-3-Clause": ["BSD-3-Clause"],
            "GPL-2.0-only": ["GPL-2.0"], "GPL-3.0-or-later": ["GPL-3.0-or-later"], "LGPL-2.1+": ["LGPL-2.1-or-later"],
            "CC-BY-SA-4.0": ["CC-BY-SA-4.0"], "Unlicense": ["Unlicense"], "(MIT OR Apache-2.0)": ["Apache-2.0", "MIT"],
            "GPL-2.0-or-later OR MIT": ["GPL-2.0-or-later", "MIT"]}
    texts = [f"#!/bin/sh\n# SPDX-License-Identifier: {tag}\nset -e\n" for tag in tags]
    assert licences_of(spark, texts) == list(tags.values())


def test_creative_commons_names(spark):
    names = {
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC-BY-NC-ND-4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "CC-BY-NC-ND-3.0",
        "Creative Commons Attribution-Share Alike 3.0 Unported license": "CC-BY-SA-3.0",
        "Creative Commons Attribution 2.5 Generic License": "CC-BY-2.5",
        "Creative Commons Attribution License (CC BY 4.0)": "CC-BY-4.0",
        "CC BY-SA 3.0": "CC-BY-SA-3.0", "CC BY-ND 2.0": "CC-BY-ND-2.0", "CC-BY-NC-1.0": "CC-BY-NC-1.0"}
    texts = [f"This work is licensed under a {name}." for name in names]
    assert licences_of(spark, texts) == [[name] for name in names.values()]
    assert licences_of(spark, ["Available under the CC BY-SA 3.0 and the GNU GPL version 2 or later."]) == [
        ["GPL-2.0-or-later", "CC-BY-SA-3.0"]]


def test_url_verdicts(spark):
    urls = ["http://A.bad.net/x", "https://example.net/en/1?q", "http://friend.com/a", "http://spam.com/b",
            "http://ok.org/fr/1", None, "no url", "http://bad.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([("spam.com", "a.bad.net"), ("ok.org", "friend.com")],
                                  "source string, target string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge_pages(pages, links, url_filter.RULES).collect()}
    assert out[0] == ("a.bad.net", "/x", "net/", "block")
    assert out[1] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert [out[k][3] for k in (2, 3, 4, 5)] == ["allow", "block", "allow", "allow"]
    assert out[6] == ("", "", None, "allow") and out[7][2] is None
    html = '<a class="x" href="//Other.org/p">o</a> <a href=\'https://b.com?x\'>b</a> <a href="/own">x</a>'
    found = url_filter.page_links(spark.createDataFrame([("http://a.com/", html)], "url string, html string"))
    assert sorted(found.collect()) == [("a.com", "b.com"), ("a.com", "other.org")]


def test_trust_and_distrust_spread_over_page_links(spark):
    linked = {"ok.org/fr/": ["friend.com"], "friend.com/": ["second.com"], "second.com/": [], "spam.com/": ["bad.net"],
              "farm.com/": ["spam.com"], "bad.net/": ["victim.com"], "victim.com/": [], "alone.com/": []}
    pages = spark.createDataFrame(
        [(k, f"http://{url}", "".join(f'<a href="http://{to}/">x</a>' for to in targets))
         for k, (url, targets) in enumerate(linked.items())], "page_id long, url string, html string")
    out = {r.host: r for r in url_filter.judge_pages(
        pages, url_filter.page_links(pages), url_filter.RULES).collect()}
    assert {host for host, r in out.items() if r.verdict == "block"} == {"bad.net", "spam.com", "farm.com"}
    assert out["ok.org"].trust > 0 and out["friend.com"].trust > out["second.com"].trust > 0
    assert out["spam.com"].distrust > out["farm.com"].distrust > 0
    assert out["victim.com"].distrust == out["alone.com"].trust == out["alone.com"].distrust == 0


def kept_words(rows, window=13):
    """(doc_id or -1, removed words, kept words) of every row, by definition."""
    order = lambda i: (i is None, i or 0)
    first = {}
    for doc, t in rows:
        words = (t or "").split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, doc), doc, key=order)
    for doc, t in rows:
        words, gone = (t or "").split(), set()
        for k in range(len(words) - window + 1):
            if order(first[tuple(words[k:k + window])]) < order(doc):
                gone |= set(range(k, k + window))
        yield (-1 if doc is None else doc, len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_repeated_passages_of_documents_that_share_an_id(spark):
    passages = [text(20) for _ in range(30)]
    rows = [(None, f"{text(k % 40)} {passages[k % 30]} {text(3)}") for k in range(1000)]
    rows += [(k % 3, f"{text(k)} {passages[k]} {text(5 * k)} {passages[-k]}") for k in range(30)]
    out = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    want = sorted((d, n, hashlib.sha256(kept.encode()).hexdigest()) for d, n, kept in kept_words(rows))
    assert want == sorted((-1 if r.doc_id is None else r.doc_id, r.n_removed, r.kept_sha256) for r in out.collect())


def test_token_pieces_are_whole_tokens():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path())
    signs = [*"abZéÿ×÷œ012²½.,;:!?'\"()-_ \t\n\r\x85\xa0　́​漢ع", "'s", "'ll", " the", "  "]
    texts = ["".join(random.choices(signs, k=k % 25)) for k in range(3000)]
    for t, ids in zip(texts, token_ids(texts, tokenizer_path()), strict=True):
        assert ids.tolist() == plain.encode(t, add_special_tokens=False).ids + [2]


def test_packed_pieces_against_the_tokenizer(spark, docs):
    out = packing.pack(docs, tokenizer_path()).toPandas()
    out["doc_id"] = out["doc_id"].fillna(-1).astype(int)
    want = []
    for (doc, t, _), ids in zip(ROWS, token_ids([r[1] for r in ROWS], tokenizer_path())):
        ends = list(range(len(ids), 0, -1024))[::-1]
        want += [(-1 if doc is None else doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                 for k, (a, b) in enumerate(zip([0, *ends], ends))]
    assert sorted(want) == sorted(
        out[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None))


def test_token_files_checksums_lookups_and_full_folders(spark, docs, scratch):
    path = str(scratch / "tokens")
    token_files.write_tokens(docs, path, tokenizer_path())
    tokens = token_files.read_tokens(spark, path)
    found = sorted((r.doc_id or -1, r.ids_crc32) for r in token_files.checksums(tokens).collect())
    assert found == sorted((r[0] or -1, zlib.crc32(ids.tobytes()))
                           for r, ids in zip(ROWS, token_ids([r[1] for r in ROWS], tokenizer_path())))
    lookup = tokens.where("doc_id = 9")
    assert "EqualTo(doc_id,9)" in lookup._jdf.queryExecution().toString() and lookup.count() == 2
    with pytest.raises(AnalysisException):
        token_files.write_tokens(docs, path, tokenizer_path())


def test_common_notices(spark):
    assert licences_of(spark, [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License v. 2.0 which is available at the address below.",
        "Name: tool\nLicense: MIT\nSize: 3", '{"version": "1.0", "license": "Apache-2.0", "main": "x"}',
        "Some words.\n\n# License\n\nMIT\n", "License\n=======\n\nBSD 3-Clause", "Dedicated under CC0 1.0 Universal.",
        "This text is dedicated to the public domain under CC0.",
    ]) == [["MPL-2.0"], ["EPL-2.0"], ["MIT"], ["Apache-2.0"], ["MIT"], ["BSD-3-Clause"], ["CC0-1.0"], ["CC0-1.0"]]
    assert not any(licences_of(spark, ["It is not licensed under the MIT License.", "Never released under the GPL 3.0.",
                                       "It may not be distributed under the Apache License 2.0.",
                                       "License: ask the author"]))


def full_edit_distance(passage, text):
    """Fewest edits that turn ``passage`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for a in passage:
        new = [row[0] + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edited_passages_against_full_edit_distance():
    draw = random.Random(8)
    for k in range(150):
        passage = "".join(draw.choices("abcdefgh ", k=draw.randint(40, 160)))
        passage = decontaminate.plain(passage)
        signs = list(passage.decode())
        for _ in range(draw.randint(0, 12)):
            at = draw.randrange(len(signs))
            signs[at] = draw.choice(["", "x", signs[at] + "y"])
        before, after = ("".join(draw.choices("abcdefgh", k=draw.choice([0, 3, 70]))) for _ in range(2))
        data = (before + "".join(signs) + after).encode()
        block = decontaminate.Passages([1], [passage], 0.05)
        want = full_edit_distance(passage, data)
        found = list(block.find(data))
        assert bool(found) == (want <= block.budget[0]), (k, want, block.budget)
        if found:
            assert found[0][2] == want and abs(found[0][1] - len(before)) <= want


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BAND_SLICE", 3)
    draw = random.Random(4)
    base = [draw.choices(WORDS, k=80) for _ in range(6)]
    rows = []
    for k in range(240):
        words = list(base[k % 6])
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(80)] = draw.choice(WORDS)
        rows.append((None if k % 4 == 0 else 1000 - k // 2, " ".join(words)))
    rows += [(None, text(30)) for _ in range(300)]

    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for _, t in rows]
    group = list(range(len(rows)))
    for a in range(240):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = group[a], group[b]
                group = [x if g == y else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None)
             for g in set(group)}
    want = sorted((d or 0, len(s), least[g] or 0) for (d, _), s, g in zip(rows, sets, group))
    out = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert want == sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in out.collect())


def test_shards_are_balanced_even_with_equal_rows(spark):
    rows = [(k, f"{'x' * (k % 50)}") for k in range(4000)] + [(7, "same")] * 4000
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = shards.shard(docs, {"doc_id": docs.doc_id, "kind": docs.doc_id * 0}).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in out]
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


def test_small_corpora_keep_good_documents(spark, data_root):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.001" / f"{t}.parquet")) for t in ("documents", "labels"))
    known = labels.where("quality = 1 and doc_id % 2 = 0")
    out = quality.judge(docs, known).join(labels.where("quality = 1 and doc_id % 2 = 1"), "doc_id")
    assert out.where("not base_failed").count() > 20
    assert out.where("not base_failed and not kept").count() <= 2
