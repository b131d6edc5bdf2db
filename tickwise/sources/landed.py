"""Landed tables: one Parquet table per name below a folder.

A table is ``<folder>/<name>.parquet``, either one file or a folder of part
files; Spark reads both the same way and prunes columns and filters at the
scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Read one landed table as a file stream.

    A table kept as a folder of part files is streamed as that folder; a
    table kept as one file is streamed from ``folder`` with a file-name
    filter.  Either way new files are picked up as they land, at most
    ``max_files_per_trigger`` per micro-batch, so a first run over a large
    backlog proceeds in bounded batches.  The schema is taken from the
    current table so the stream starts without inference.
    """
    path = table_path(folder, name)
    current = spark.read.parquet(path)
    files = current.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(current.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table lies at ``path``; other errors than its absence are raised."""
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
