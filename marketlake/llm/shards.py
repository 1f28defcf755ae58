"""Cutting a corpus into shards of near equal bytes that keep like documents together.

A k-d tree over the documents' metadata: each node is split at its median, weighted by
bytes, along the dimension in which it is widest, until the leaves reach the target
size. Ties are split by a hash of the document, equal rows by one of the row, so neither a
frequent value nor a document delivered many times decides the size of a shard.

Medians come from histograms over all rows that are narrowed down around the middle:
one row per node and bin leaves each task. The tree (one split per node) is all that
passes through the driver.

The size of a document is its UTF-8 bytes plus one; null texts have none, nulls in the
metadata sort first. Every row gets a shard, repeated ones too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.llm.numbering import offsets
from marketlake.sources.scratch import stored

SHARDS = 8
BINS = 1 << 14
#: A key is the value, then a hash of the document, then one of the row.
VALUE_BITS, HASH_BITS, ROW_BITS = 26, 18, 12
TIE_BITS = HASH_BITS + ROW_BITS
KEY_BITS = VALUE_BITS + TIE_BITS


def keyed(rows: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Add ``keys``: per dimension the value's place between least and greatest, then a tie."""
    values = rows.select("*", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"dim_{name}")
                                for name, c in dimensions.items()])
    ends = values.agg(*[f(f"dim_{name}") for name in dimensions for f in (F.min, F.max)]).first()
    tie = (F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(1 << HASH_BITS)) * (1 << ROW_BITS)
           + F.pmod(F.xxhash64("row"), F.lit(1 << ROW_BITS)))
    keys = []
    for k, name in enumerate(dimensions):
        low, high = ends[2 * k] or 0.0, ends[2 * k + 1] or 0.0
        place = (F.col(f"dim_{name}") - low) / (high - low or 1.0) * ((1 << VALUE_BITS) - 1)
        keys.append(place.cast("bigint") * (1 << TIE_BITS) + tie)
    return values.select(*rows.columns, F.array(*keys).alias("keys"))


def medians(rows: DataFrame) -> list:
    """(leaf, cut): the key below which half of each leaf's bytes lie.

    ``rows`` has ``leaf``, ``key`` and ``size``.
    """
    spark = rows.sparkSession
    bounds = (rows.groupBy("leaf").agg((F.sum("size") / 2).alias("wanted"))
              .withColumn("low", F.lit(0).cast("bigint")))
    width = 1 << KEY_BITS
    while width > 1:
        step = max(1, width // BINS)
        inside = (F.col("key") >= F.col("low")) & (F.col("key") < F.col("low") + width)
        bins = (rows.join(F.broadcast(bounds), "leaf").where(inside)
                .groupBy("leaf", "low", "wanted",
                         F.floor((F.col("key") - F.col("low")) / step).alias("bin"))
                .agg(F.sum("size").alias("bytes")))
        before = F.sum("bytes").over(Window.partitionBy("leaf").orderBy("bin")) - F.col("bytes")
        found = (bins.withColumn("before", before)
                 .where((F.col("before") < F.col("wanted"))
                        & (F.col("wanted") <= F.col("before") + F.col("bytes")))
                 .select("leaf", (F.col("wanted") - F.col("before")).alias("wanted"),
                         (F.col("low") + F.col("bin") * step).alias("low"))).collect()
        # One row per leaf: a table of the size of the tree.
        bounds = spark.createDataFrame(found, "leaf int, wanted double, low bigint")
        width = step
    return [(row["leaf"], row["low"]) for row in found]


def split(rows: DataFrame, dimensions: int) -> DataFrame:
    """Replace every ``leaf`` by two of half its bytes."""
    spans = rows.groupBy("leaf").agg(*[
        (F.max(F.col("keys")[k]) - F.min(F.col("keys")[k])).alias(f"span_{k}")
        for k in range(dimensions)]).collect()
    widest = [(row["leaf"], max(range(dimensions), key=lambda k: row[k + 1])) for row in spans]
    spark = rows.sparkSession
    axes = F.broadcast(spark.createDataFrame(widest, "leaf int, axis int"))
    rows = rows.join(axes, "leaf").withColumn("key", F.expr("keys[axis]")).drop("axis")
    cuts = F.broadcast(spark.createDataFrame(medians(rows), "leaf int, cut bigint"))
    upper = (F.col("key") > F.col("cut")).cast("int")
    return rows.join(cuts, "leaf").withColumn("leaf", 2 * F.col("leaf") + upper).drop("key", "cut")


def shard(docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and its ``slot`` there.

    ``target_bytes`` bounds the size of a shard up to single documents; without it there
    are ``SHARDS`` of equal size.
    """
    text = F.coalesce("text", F.lit(""))
    named = {f"meta_{k}": c for k, c in enumerate(dimensions.values())}
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       *[c.alias(name) for name, c in named.items()])
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    depth = math.ceil(math.log2(max(1.0, total / target_bytes if target_bytes else SHARDS)))
    rows = stored(keyed(rows, {name: F.col(name) for name in named}), "shard-keys")
    rows = rows.select("doc_id", "size", "text_crc32", "keys", F.lit(0).alias("leaf"))
    for _ in range(depth if total else 0):
        rows = split(rows, len(dimensions))
    # Within a task the rows of a shard follow each other; their numbers need only an offset.
    placed = stored(rows.withColumnRenamed("leaf", "shard").drop("keys").sortWithinPartitions("shard")
                    .withColumn("at", F.monotonically_increasing_id()), "shard-placed")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    first = placed.groupBy("shard", "part").agg(F.min("at").alias("first"))
    before = offsets(placed, "part", F.count(F.lit(1)), by=["shard"])
    return (placed.join(first.join(before, ["shard", "part"]), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.col("at") - F.col("first")).alias("slot")))


def run_sharding(spark, source_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    # Texts of one language and one source stay together where sizes allow.
    code = lambda name: F.conv(F.substring(F.md5(F.coalesce(name, F.lit(""))), 1, 7), 16, 10)
    found = shard(docs, {"lang": code("lang"), "source": code("source"), "n_chars": F.log1p("n_chars"),
                         "doc_id": F.col("doc_id")})
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
