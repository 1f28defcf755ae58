"""Streaming readers for landed access-log files and order-line exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlake import schemas


def log_file_stream(spark: SparkSession, landing_dir: str, fmt: str = "text",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (file_name, line) rows from log files landing in ``landing_dir``.

    ``fmt='text'`` reads raw log files (file_name is the file's path);
    ``fmt='parquet'`` reads landed (file_name, line) tables. Sub-folders are
    searched; files are taken oldest first and each file is read once.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        lines = reader.format("text").load(landing_dir)
        return lines.select(F.col("_metadata.file_path").alias("file_name"),
                            F.col("value").alias("line"))
    if fmt == "parquet":
        return reader.schema(schemas.ACCESS_LOG).parquet(landing_dir)
    raise ValueError(f"unknown log landing format: {fmt!r}")


def order_line_stream(spark: SparkSession, landing_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming order-line rows (quantity still text) from landed Parquet exports."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(schemas.as_nullable(schemas.ORDER_LINE_RAW)).parquet(landing_dir)


def order_export_stream(spark: SparkSession, landing_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming order versions from landed Parquet exports."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(schemas.as_nullable(schemas.ORDER_EXPORT)).parquet(landing_dir)
