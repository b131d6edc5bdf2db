"""Connected components of links that may number billions."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import new_work_dir

_work_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, safe from lost executors."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _work_tables[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that ``written`` made in this process and that nothing reads any more."""
    for table in tables:
        session = table.sparkSession
        path = session._jvm.org.apache.hadoop.fs.Path(_work_tables.pop(table))
        path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame) -> DataFrame:
    """``item`` and ``component``, the smallest item reachable, for items that have links.

    ``links`` has the columns ``a`` and ``b``.  Each round points every
    neighbour of an item, and then the item itself, to the smallest neighbour
    known, until nothing changes.  The rounds grow with the logarithm of the
    longest chain, and only minima are ever gathered for an item.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
        before = links
        links = written(small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "links")
        discard(before)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("item"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("item"), "component").distinct())
