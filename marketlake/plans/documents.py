"""Orders with their lines as JSON documents, the form in which partner systems exchange them.

Partners add fields of their own, and not every file has the same ones. Documents are therefore read as
VARIANT values: the shop's fields get their types, all others are kept in ``more``, of the order and
of each line, and are written out again with the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketlake.plans.merge import ORDER_COLUMNS
from marketlake.session import shared_dir
from marketlake.sources.tables import read_tables

ORDER_FIELDS = dict(zip(ORDER_COLUMNS, ["bigint", "timestamp_ntz", "bigint", "decimal(10,2)", "string"]))
LINE_FIELDS = {"product_id": "bigint", "quantity": "string", "price_per_unit": "decimal(10,2)",
               "total": "decimal(10,2)"}
OBJECT = "map<string,variant>"


def order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per different order row, with all lines of its id in ``lines``.

    Lines are sorted by their fields; equal ones are all kept. Lines of an id without an order make a
    document with only that id. Missing ids are matched like any other value, so no line is lost.
    """
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*LINE_FIELDS))).alias("lines"))
    found = orders.select(*ORDER_COLUMNS).distinct().join(
        baskets, F.col("id").eqNullSafe(F.col("order_id")), "full")
    none = F.array().cast(baskets.schema["lines"].dataType)
    return found.select(F.coalesce("id", "order_id").alias("id"), *ORDER_COLUMNS[1:],
                        F.coalesce("lines", none).alias("lines"))


def _object(record, fields: list[str], has_more: bool) -> Column:
    """The JSON object of a record's fields and of those in its ``more``."""
    known = F.to_variant_object(F.struct(*[record[f].alias(f) for f in fields])).cast(OBJECT)
    return F.map_concat(known, F.coalesce(record["more"], F.create_map().cast(OBJECT))) if has_more else known


def write_documents(documents: DataFrame, folder: str) -> None:
    """One JSON document per line of the text files in ``folder``, which must be new."""
    line_has_more = "more" in documents.schema["lines"].dataType.elementType.names
    lines = F.transform("lines", lambda line: _object(line, list(LINE_FIELDS), line_has_more))
    rows = documents.withColumn("lines", F.to_variant_object(lines))
    document = _object(rows, [*ORDER_FIELDS, "lines"], "more" in documents.columns)
    rows.select(F.to_json(document)).write.text(folder)


def _known(value: Column, fields: dict[str, str]) -> list[Column]:
    return [F.variant_get(value, f"$.{name}", kind).alias(name) for name, kind in fields.items()]


def _more(value: Column, known: list[str]) -> Column:
    return F.map_filter(value.cast(OBJECT), lambda name, _: ~name.isin(known)).alias("more")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``, whatever fields each file has; a field that is not there is null."""
    read = spark.read.option("singleVariantColumn", "document").option("mode", "FAILFAST").json(folder)
    document = F.col("document")
    lines = F.transform(F.variant_get(document, "$.lines", "array<variant>"),
                        lambda line: F.struct(*_known(line, LINE_FIELDS), _more(line, list(LINE_FIELDS))))
    return read.select(*_known(document, ORDER_FIELDS), lines.alias("lines"),
                       _more(document, [*ORDER_FIELDS, "lines"]))


def run_order_documents(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write all orders as documents and return them as read back."""
    folder = folder or shared_dir(spark, "exports", "order-documents", fresh=True)
    write_documents(order_documents(*read_tables(spark, source_dir, "b2b_order", "b2b_order_line")), folder)
    plain = F.transform("lines", lambda line: F.struct(*[line[f].alias(f) for f in LINE_FIELDS]))
    return read_documents(spark, folder).withColumn("lines", plain).drop("more")
