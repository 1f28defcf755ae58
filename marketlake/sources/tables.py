"""Reading the delivered shop tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.session import ensure_utc


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``.

    Known tables are read with their declared column types (all nullable, as
    files do not enforce constraints), so that a drifting file type fails
    early instead of propagating. The session time zone is set to UTC: log
    instants, UTC days and differences between order times assume it.
    """
    ensure_utc(spark)
    df = spark.read.parquet(table_path(source_dir, name))
    schema = schemas.SOURCE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]
