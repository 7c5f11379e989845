"""Batch and stream readers of the raw tables, always with declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickflow.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a raw table (a file, a folder of files or a glob) as a stream.

    If ``max_bytes_per_trigger`` is given, it sizes the micro-batches instead of the number of files.
    """
    if not any(c in path for c in "*?[{"):
        # Spark streams a single file only where a pattern names it.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(RAW_TABLES[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str | StructType, kind: str = "parquet") -> DataFrame:
    """The table of Parquet (or other) files at ``path``, empty where no job has written yet.

    Any other failure to read it is raised.
    """
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
