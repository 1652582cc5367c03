"""Parquet tables in a folder, one `<name>.parquet` each, read with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from viplens.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; the schema is declared, never inferred, when known.

    Column pruning and filter pushdown reach the Parquet scan because the
    read stays a plain relation for Catalyst.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
