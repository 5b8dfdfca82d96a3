"""Batch and streaming readers that apply the input tables' declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.schemas import INPUTS, require_columns


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``.

    The file schema is validated first, because Spark would silently fill a missing column with nulls.
    """
    path = f"{data_dir}/{table_name}.parquet"
    require_columns(spark.read.parquet(path).schema, INPUTS[table_name], path)
    return spark.read.schema(INPUTS[table_name]).parquet(path)


def stream_input(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files recursively from a landing directory, using an input table's declared schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
