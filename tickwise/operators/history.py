"""Type 2 history of campaign attributes.

Each campaign's change log is ordered by ``changed_at`` then ``change_id``; a
change equal to the previous one in every tracked attribute (NULLs equal,
case and spaces count) opens no version.  Windows are per campaign, whose
change count is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ["status", "bid_micros", "label", "campaign_name"]
HISTORY_COLUMNS = ["campaign_id", "version", "valid_from", "valid_to", *TRACKED, "is_current"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Re-delivered changes (same ``change_id``, identical rows) count once."""
    return changes.select("change_id", "campaign_id", "changed_at", *TRACKED).distinct()


def versioned_changes(log: DataFrame) -> DataFrame:
    """Every change of ``log``, which holds each once, with the version that it opens.

    A change that opens no version has NULL as ``version``.
    """
    order = Window.partitionBy("campaign_id").orderBy("changed_at", "change_id")
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in TRACKED])
    first = F.lag("change_id").over(order).isNull()
    opening = Window.partitionBy("campaign_id", "_opens").orderBy("changed_at", "change_id")
    return (log.withColumn("_opens", first | ~same)
            .withColumn("version", F.when(F.col("_opens"), F.row_number().over(opening)).cast("int"))
            .withColumn("valid_from", F.col("changed_at"))
            .withColumn("valid_to", F.lead("changed_at").over(opening))
            .withColumn("is_current", F.col("valid_to").isNull())
            .drop("_opens"))


def scd2_history(changes: DataFrame) -> DataFrame:
    """Versions with ``valid_from``, ``valid_to`` (NULL for the last) and ``is_current``."""
    return (versioned_changes(distinct_changes(changes)).where("version IS NOT NULL")
            .select(*HISTORY_COLUMNS))
