"""All stages on a small corpus (made up for the test) with one fault per document."""

import random

import corpus_pipeline
from marketlake.sources.scratch import stored

WORDS = "the house is with other things and people were in a large garden when rain came over hills".split()


def test_each_stage_takes_its_documents(spark, scratch):
    draw = random.Random(1)
    text = lambda n: " ".join(draw.choices(WORDS, k=n)) + f" {draw.random()}"
    passage, item = text(60), text(50)
    base = [(k, text(120), "en", "web", 0) for k in range(40)]
    rows = base + [(50, base[3][1], "en", "web", 0), (51, base[3][1].replace("house", "home", 1), "en", "web", 0),
                   (52, "12 34 %", None, "web", 0), (53, None, "en", None, 0), (54, "", "en", "web", 0),
                   (60, f"{text(80)} {passage} {text(80)}", "en", "web", 0),
                   (61, f"{text(80)} {passage} {text(80)}", None, "web", 0),
                   (70, f"{text(80)} {item} {text(80)}", "en", "web", 0), (None, text(100), "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(scratch / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(scratch / "benchmark.parquet"))
    docs, left = spark.read.parquet(str(scratch / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(scratch)), f"test-{name}")
        left[name] = {r.doc_id for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
        if name == "repeated_passages":
            texts = {r.doc_id: r.text for r in docs.where("doc_id in (60, 61)").collect()}
            assert passage in texts[60] and passage not in texts[61]
    good = {*range(40), 60, 61, None}
    assert left["language"] == good | {50, 51, 70}
    assert left["near_duplicates"] == left["repeated_passages"] == good | {70}
    assert left["benchmark"] == left["packing"] == good
