"""Replacing whole partitions of a stored Parquet table without losing rows.

Spark's dynamic overwrite deletes a partition before it moves the new files
in, so a job stopped between the two would lose that partition.  Here the new
rows are first written beside the table and marked complete by one small file.
Until the mark is written the table is untouched; from then on the next call
of ``recover`` finishes the replacement, however often it is stopped.  While a
replacement is pending, readers can miss its partitions.  One writer at a time
is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.sources.inventory import list_files
from tickwise.sources.landed import path_exists


class ReplaceablePartitions:
    """The table at ``path``, partitioned by ``column``; files are sorted by ``order``."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: str,
                 order: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.schema: StructType = StructType.fromDDL(schema)
        self.order = order
        self.pending_rows = f"{self.path}_replacement/rows"
        self.pending_values = f"{self.path}_replacement/ready"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace(self, rows: DataFrame, values: list) -> None:
        """Make ``rows`` the whole content of the partitions ``values``.

        ``rows`` may be read from the table itself.  Rows that one task writes
        stay in one file per partition.  A partition without rows keeps one
        file that holds none.
        """
        self.recover()
        if not values:
            return
        rows.select(*self.schema.names).write.mode("overwrite").parquet(self.pending_rows)
        self._mark([str(value) for value in values])
        self.recover()

    def recover(self) -> bool:
        """Finish a replacement that was stopped; True when there was one."""
        if not path_exists(self.spark, self.pending_values):
            return False
        values = [row.value for row in self.spark.read.parquet(self.pending_values).collect()]
        if not values:
            return False
        self._apply(values)
        self._mark([])
        self._nothing().write.mode("overwrite").parquet(self.pending_rows)
        return True

    def _mark(self, values: list[str]) -> None:
        (self.spark.createDataFrame([(value,) for value in values], "value STRING")
         .coalesce(1).write.mode("overwrite").parquet(self.pending_values))

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def _whole_files(self) -> SparkSession:
        """A session that reads each pending file in a task of its own, so that no
        shuffle is needed to keep its rows together."""
        largest = list_files(self.spark, self.pending_rows).agg(F.max("size_bytes")).first()[0]
        session = self.spark.newSession()
        session.conf.set("spark.sql.session.timeZone", self.spark.conf.get("spark.sql.session.timeZone"))
        for name in ("maxPartitionBytes", "openCostInBytes"):
            session.conf.set(f"spark.sql.files.{name}", str(max(largest or 0, 4 << 20)))
        return session

    def _apply(self, values: list[str]) -> None:
        rows = self._whole_files().read.schema(self.schema).parquet(self.pending_rows)
        (rows.sortWithinPartitions(self.column, *self.order)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.column).parquet(self.path))
        filled = {str(row[0]) for row in rows.select(self.column).distinct().collect()}
        for value in sorted(set(values) - filled):
            (self._nothing().drop(self.column).coalesce(1)
             .write.mode("overwrite").parquet(f"{self.path}/{self.column}={value}"))
