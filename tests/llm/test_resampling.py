"""Importance resampling against a plain version of its definition."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marketlake.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = [f"Term{k}" for k in range(50)]


def text(k):
    return ", ".join(NAMES[(k * j * j + j) % 50] for j in range(10 + k % 30))


ROWS = [*((k, text(k)) for k in range(60)), (7, text(7)), (7, text(7)), (None, text(8)), (60, None), (61, ""),
        (62, " .\0; "), (63, "É\0é ÿ a-b 1.5 " * 20), (64, "one"), (65, text(3) * 40)]
TARGET = ["term1 Term2, term3", "term1\0term5", None, ""]


def parts(t):
    words = WORD.findall((t or "").encode().lower())
    return words, words + [a + b" " + b for a, b in zip(words, words[1:])]


def expected():
    corpus, target = (Counter(zlib.crc32(f) % 10000 for t in texts for f in parts(t)[1])
                      for texts in ([t for _, t in ROWS], TARGET))
    total, wanted = sum(corpus.values()) + 10000, sum(target.values()) + 10000
    rows = []
    for doc, t in ROWS:
        words, found = parts(t)
        gain = [math.floor(1000 * math.log((target[b] + 1) * total / ((corpus[b] + 1) * wanted)))
                for b in (zlib.crc32(f) % 10000 for f in found)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(found), weight, score, len(words)])
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = order[:25 * len(order) // 100]
    return sorted((r[0] or -1, *r[1:4], next((k for k, d in enumerate(drawn, 1) if d is r), 0)) for r in rows)


@pytest.mark.parametrize("part_bytes", [16, 1 << 22])
def test_draw_against_definition(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(resampling, "PART_BYTES", part_bytes)
    docs = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, rank int")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    out = resampling.ranked(docs, target)
    assert sorted((r.doc_id or -1, r.n_features, r.weight, r.score, r["rank"] or 0)
                  for r in out.collect()) == expected()
    kept = resampling.resample(docs, target)
    drawn = {r.doc_id for r in out.where("rank is not null").collect()}
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == drawn


def test_no_pair_crosses_documents():
    seen = list(resampling.features([b"a b", b"", b"c", b"\xc3\xa9"]))
    texts = np.concatenate([text for _, text, _ in seen])
    assert sorted(texts.tolist()) == [0, 0, 0, 2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, text(5))], "doc_id long, text string")
    assert resampling.ranked(docs.limit(0), docs).count() == 0
    assert resampling.ranked(docs, docs.limit(0)).first()["rank"] is None
