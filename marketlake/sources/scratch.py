"""Intermediate tables on shared storage, removed when the application ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import shared_dir
from marketlake.sources.files import _fs_and_path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder, deleted with the application."""
    path = shared_dir(spark, "scratch", name, fresh=True)
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.mkdirs(hpath.getParent())
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    return path


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return it read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several later branches read the same rows.
    """
    path = scratch_dir(df.sparkSession, name)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
