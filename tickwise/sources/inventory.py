"""Flat-file bucket inventory from object listings, without reading objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = ["object_key", "size_bytes", "last_modified"]


def data_files(listing: DataFrame) -> DataFrame:
    """Objects that are data: not a folder marker, not empty, and whose last
    path segment starts with neither '_' nor '.'."""
    name = F.substring_index("object_key", "/", -1)
    return listing.where(~F.col("object_key").endswith("/")
                         & (F.col("size_bytes") > 0)
                         & ~name.startswith("_") & ~name.startswith("."))


def flatfile_inventory(listing: DataFrame) -> DataFrame:
    """Files, bytes and latest modification per dataset and month.

    The dataset is the key up to its second '/'; the month comes from the two
    segments after it when they are a four-digit year and a two-digit month.
    """
    parts = F.split("object_key", "/")
    year, month = F.get(parts, 2), F.get(parts, 3)
    dated = year.rlike(r"^[0-9]{4}$") & month.rlike(r"^[0-9]{2}$")
    files = data_files(listing).select(
        F.substring_index("object_key", "/", 2).alias("dataset"),
        F.when(F.coalesce(dated, F.lit(False)), F.concat(year, F.lit("-"), month)).alias("month"),
        "size_bytes", "last_modified")
    return (files.groupBy("dataset", "month")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes"),
                 F.max("last_modified").alias("last_modified")))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """A listing of the files below ``root`` in the listing's columns.

    The binary-file source lists files and reads their contents only when
    the ``content`` column is selected, which it is not here.  Keys are
    relative to ``root``.
    """
    prefix = root.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    key = F.expr(f"substring(path, instr(path, {_sql_text(prefix.split(':', 1)[-1])}) "
                 f"+ {len(prefix.split(':', 1)[-1])})")
    return files.select(key.alias("object_key"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("last_modified"))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
