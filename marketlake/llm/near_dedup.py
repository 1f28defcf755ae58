"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard verification.

A document's set holds the hashes of its distinct five-word sequences (a shorter
text is one sequence); A-Z count as a-z. Two documents are linked when their sets
overlap by at least ``percent`` of their union, and all documents that links
connect form one group, known by its smallest ``doc_id``.

1. *Signatures.* One permutation spreads the set over a ring, a second one gives
   each place of the ring its rank. Coordinate k is the least rank after turning
   the ring by k places, so all 128 come from two permutations, read as 128
   neighbouring ranks per sequence. Equal sets become one node from here on.
2. *Banding.* Two sets of similarity 0.8 share none of the 32 bands of four
   coordinates with a probability below one in ten million.
3. *Bounds.* A sequence that no other candidate holds cannot be in an overlap. From
   the number of sequences each candidate may share (a count-min sketch, never
   too low) follows an upper bound of every pair's similarity. It removes edited
   copies that only resemble a common origin, without comparing them.
4. *Verification* on whole sets, in two steps: each member of a bucket against the
   one with the fewest sequences of its own, then the pairs that the links found so far
   leave apart and whose bound still allows one.

Results are one row per row of the input. Null, empty and blank texts have an
empty set and are linked with nothing. A null ``doc_id`` never names a group that
has another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from marketlake.llm.repeats import RepeatSketch, cells_for, repeat_sketch
from marketlake.llm.words import shingles
from marketlake.operators.components import bipartite_components
from marketlake.sources.scratch import stored

PERCENT = 85
BANDS, BAND_ROWS = 32, 4
RING_BITS = 22
SPREAD = np.uint64(0xD6E8FEB86659FD93)
#: Sets, and sequences in them, that a task keeps while it compares pairs.
KNOWN_SETS, KNOWN_SEQUENCES = 200, 10_000_000
#: Members of a band that one task compares with all others of it.
BAND_SLICE = 500


@lru_cache(maxsize=1)
def ranks() -> np.ndarray:
    """Row p: the ranks of the places p, p + 1, ... on the ring."""
    rank = np.random.default_rng(20240229).permutation(1 << RING_BITS).astype(np.int32)
    width = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.r_[rank, rank[:width - 1]], width)


def signature(sequences: np.ndarray) -> np.ndarray:
    place = ((sequences * SPREAD) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    least = [ranks()[place[k:k + 8192]].min(axis=0) for k in range(0, len(place), 8192)]
    return np.min(least, axis=0)


def word_set(text: str | None) -> np.ndarray:
    return shingles((text or "").encode().lower())


def node_of(sequences: np.ndarray) -> int:
    """One number per distinct set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(sequences.tobytes())).view(np.int64))


def signed_set(text: pd.Series) -> pd.DataFrame:
    """Size, node and band keys of each text's set; no node for an empty set."""
    rows = []
    for found in map(word_set, text):
        if len(found):
            bands = signature(found).reshape(BANDS, BAND_ROWS)
            rows.append((len(found), node_of(found),
                         [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) >> 1
                          for k, band in enumerate(bands)]))
        else:
            rows.append((0, None, None))
    sizes, nodes, bands = zip(*rows) if rows else ((), (), ())
    return pd.DataFrame({"n_shingles": sizes, "node": pd.array(nodes, dtype="Int64"),
                         "bands": pd.Series(bands, dtype=object)})


def may_link(percent: int, most: Column | None = None) -> Column:
    """Whether candidates a and b, which share ``most`` sequences at most, can be linked.
    No more are shared than either has in common with anyone."""
    most = F.least("a.common", "b.common") if most is None else most
    return 100 * most >= percent * (F.col("a.n") + F.col("b.n") - most)


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(a, b, both, linked): for each pair the size of the overlap of their whole sets, and
    whether it is large enough."""
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}

        def set_of(node: int, text: str) -> np.ndarray:
            if node not in known:
                if len(known) > KNOWN_SETS or sum(map(len, known.values())) > KNOWN_SEQUENCES:
                    known.clear()
                known[node] = word_set(text)
            return known[node]

        for batch in batches:
            overlap, linked = [], []
            for a, b, text_a, text_b in batch.itertuples(index=False, name=None):
                x, y = set_of(a, text_a), set_of(b, text_b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                overlap.append(both)
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch[["a", "b"]].assign(both=overlap, linked=linked)

    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInPandas(compare, "a long, b long, both long, linked boolean"))


def with_hub(members: DataFrame, compared: DataFrame) -> DataFrame:
    """Add ``hub``, of those each member was compared with the one that most others were
    too, and ``inside``, the sequences shared with it."""
    popular = compared.groupBy("b").agg(F.count(F.lit(1)).alias("times"))
    itself = (members.select("node", "n").distinct().join(popular, F.col("node") == F.col("b"))
              .select(F.col("node").alias("a"), F.col("node").alias("b"), F.col("n").alias("both")))
    hubs = (compared.select("a", "b", "both").union(itself).join(popular, "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.max_by(F.struct(F.col("b").alias("hub"), F.col("both").alias("inside")),
                          F.struct("times", "b")).alias("h")))
    return members.join(hubs.select("node", "h.*"), "node", "left")


def candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(node, text), one row for each candidate node, from the document that names it."""
    # Several texts can stand under one doc_id, and null is an id here as well.
    same = (docs["doc_id"].eqNullSafe(candidates["doc_id"])
            & (F.xxhash64(docs["text"]) == candidates["text_hash"]))
    return docs.join(candidates, same).select("node", "text").dropDuplicates(["node"])


def connected(found: DataFrame) -> DataFrame:
    """(node, part): the linked nodes and the least node that links lead to."""
    ends = found.union(found.select("a", "a")).union(found.select("b", "b"))
    _, parts = bipartite_components(ends, "a", "b")
    return parts.select(F.col("b").alias("node"), F.col("component").alias("part"))


def links(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect all nodes of a group."""
    members = nodes.select("node", "doc_id", "text_hash", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("key").count().where("count > 1").select("key")
    members = stored(members.join(shared, "key"), "near-members")
    texts = stored(candidate_texts(docs, members.select("node", "doc_id", "text_hash").distinct()),
                   "near-texts")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = repeat_sketch(texts, ["text"], lambda row: word_set(row[0]), cells_for(size // 6))
    bits = docs.sparkSession.sparkContext.broadcast((sketch.bits, sketch.cells))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = RepeatSketch(*bits.value)
        for batch in batches:
            sets = [word_set(text) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "n": [len(s) for s in sets],
                                "common": [int(known.repeated(s).sum()) for s in sets]})

    counts = texts.mapInPandas(count, "node long, n long, common long")
    members = stored(members.join(counts.where(100 * F.col("common") >= percent * F.col("n")),
                                  "node").drop("doc_id", "text_hash"), "near-bounded")

    hubs = (members.groupBy("key")
            .agg(F.min(F.struct(F.col("n") - F.col("common"), "node", "n", "common")).alias("hub"))
            .select("key", "hub.*"))
    spokes = (members.alias("a").join(hubs.alias("b"), "key")
              .where((F.col("a.node") != F.col("b.node")) & may_link(percent))
              .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    compared = stored(verified(spokes, texts, percent), "near-compared")
    first = compared.where("linked").select("a", "b")

    members = (members.join(connected(first), "node", "left")
               .withColumn("part", F.coalesce("part", "node")))
    open_keys = (members.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y"),
                                            (1 + F.count(F.lit(1)) / BAND_SLICE).cast("int").alias("slices"))
                 .where("x < y").drop("x", "y"))
    rest = (with_hub(members, compared).join(open_keys, "key")
            .join(nodes.select("node", "bands"), "node"))
    # What two members of one hub share lies either inside the hub or outside of it.
    outside = F.least(F.col("a.common") - F.col("a.inside"), F.col("b.common") - F.col("b.inside"))
    most = F.when(F.col("a.hub") == F.col("b.hub"), F.least("a.inside", "b.inside") + outside)
    # A pair that shares several bands is taken in the first of them only.
    first_band = F.array_position(
        F.zip_with("a.bands", "b.bands", lambda x, y: x == y), F.lit(True)) == F.col("a.band") + 1
    # A large band is compared in slices, each against the whole band.
    one = rest.withColumn("slice", F.pmod("node", "slices").cast("int"))
    all_slices = rest.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    pairs = (one.alias("a").join(all_slices.alias("b"), ["key", "slice"])
             .where((F.col("a.node") < F.col("b.node")) & (F.col("a.part") != F.col("b.part"))
                    & may_link(percent, F.coalesce(most, F.least("a.common", "b.common")))
                    & first_band)
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    return first.union(verified(pairs, texts, percent).where("linked").select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``
    (it names its group); ``text_hash`` and the group's number ``cluster`` (null for an
    empty set) tell apart rows that share a ``doc_id``."""
    docs = docs.select("doc_id", "text")
    sign = F.pandas_udf(signed_set, "n_shingles long, node long, bands array<long>")
    signed = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sign("text").alias("s"))
                    .select("doc_id", "text_hash", "s.*"), "near-signed")
    nodes = stored(signed.where("node is not null").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"),
                        F.min_by("text_hash", F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
                        .alias("text_hash"), F.any_value("bands").alias("bands")),
                   "near-nodes")
    found = stored(links(docs, nodes, percent), "near-found")
    named = (nodes.select("node", "doc_id").join(connected(found), "node", "left")
             .select("node", "doc_id", F.coalesce("part", "node").alias("cluster")))
    names = named.groupBy("cluster").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(names, "cluster").select("node", "component_id", "cluster")
    group = F.coalesce("component_id", "doc_id")
    return (signed.drop("bands").join(groups, "node", "left")
            .select("doc_id", "n_shingles", group.alias("component_id"),
                    F.col("doc_id").eqNullSafe(group).alias("kept"), "text_hash", "cluster"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest ``doc_id`` (a null one comes
    last). Documents without words go."""
    order = lambda c: F.struct(F.col(c).isNull(), c, "text_hash")
    chosen = (near_duplicates(docs, percent).where("cluster is not null")
              .groupBy("cluster").agg(F.min_by(F.struct("doc_id", "text_hash"), order("doc_id"))
                                      .alias("chosen"))
              .select("chosen.doc_id", "chosen.text_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"))
    same = ((rows["text_hash"] == chosen["text_hash"])
            & rows["row.doc_id"].eqNullSafe(chosen["doc_id"]))
    return (rows.join(chosen, same, "left_semi").dropDuplicates(["text_hash", "row"])
            .select("row.*"))


def run_near_dedup(spark, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
