"""The ad warehouse and the campaign history store."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tickwise.functions.dates import utc_date
from tickwise.operators import ads as ad_ops
from tickwise.operators.history import scd2_history
from tickwise.plans.ads import AdWarehouse, CampaignHistoryStore
from tickwise.sources.landed import read_table


def test_reloading_the_same_exports_changes_no_row(spark, data_root):
    folder = f"{data_root}/sf0.01"
    hourly, daily = read_table(spark, folder, "ad_hourly"), read_table(spark, folder, "ad_daily")
    changes = read_table(spark, folder, "campaign_changes")
    warehouse = AdWarehouse(spark, tempfile.mkdtemp(prefix="ads-", dir="/tmp"))
    warehouse.load(hourly, daily, changes)
    first = warehouse.daily_with_names().collect()
    warehouse.load(hourly, daily, changes)
    again = warehouse.daily_with_names().collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    expected = ad_ops.hourly_to_daily(ad_ops.latest_restatement(hourly), daily)
    assert len(first) == expected.count()


def test_a_late_daily_row_replaces_the_hourly_one(spark, data_root):
    folder = f"{data_root}/sf0.01"
    hourly, daily = read_table(spark, folder, "ad_hourly"), read_table(spark, folder, "ad_daily")
    changes = read_table(spark, folder, "campaign_changes")
    warehouse = AdWarehouse(spark, tempfile.mkdtemp(prefix="ads-", dir="/tmp"))
    warehouse.load(hourly, daily.limit(0), changes)
    assert warehouse.table("fact_ad_daily").where("source = 'daily'").count() == 0
    warehouse.load(hourly.limit(0), daily, changes)
    stored = warehouse.table("fact_ad_daily").drop("month")
    expected = ad_ops.hourly_to_daily(ad_ops.latest_restatement(hourly), daily)
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected.select(*stored.columns)).count() == 0


def test_history_merged_day_by_day_equals_history_of_the_whole_log(spark, data_root):
    changes = read_table(spark, f"{data_root}/odd", "campaign_changes")
    dated = changes.withColumn("_day", utc_date("ingested_at"))
    days = [r._day for r in dated.select("_day").distinct().orderBy("_day").collect()]
    store = CampaignHistoryStore(spark, tempfile.mkdtemp(prefix="hist-", dir="/tmp"), buckets=4)
    for day in days[:12]:
        store.merge(dated.where(F.col("_day") == day).drop("_day"))
    store.merge(dated.where(F.col("_day").isin(days[12:])).drop("_day"))
    store.merge(changes)
    merged, whole = store.history(), scd2_history(changes)
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0


def test_a_merge_of_many_campaigns_adds_one_file(spark, data_root):
    changes = read_table(spark, f"{data_root}/sf0.01", "campaign_changes")
    store = CampaignHistoryStore(spark, tempfile.mkdtemp(prefix="hist-", dir="/tmp"))
    for part in (1, 0, 2):  # changes dated before stored versions come later
        store.merge(changes.where(F.pmod("change_id", F.lit(3)) == part))
    assert len(store.history().inputFiles()) == 3
    assert store.history().exceptAll(scd2_history(changes)).count() == 0
    assert store.history().count() == scd2_history(changes).count() > 0


def test_late_changes_alone_refresh_the_stored_hours(spark, data_root):
    folder = f"{data_root}/sf0.01"
    hourly, daily = read_table(spark, folder, "ad_hourly"), read_table(spark, folder, "ad_daily")
    changes = read_table(spark, folder, "campaign_changes")
    early = F.pmod(F.col("change_id"), F.lit(2)) == 0
    warehouse = AdWarehouse(spark, tempfile.mkdtemp(prefix="ads-", dir="/tmp"))
    warehouse.load(hourly, daily, changes.where(early))
    warehouse.load(hourly.limit(0), daily.limit(0), changes.where(~early))
    expected = ad_ops.attributes_on_fact(ad_ops.latest_restatement(hourly), scd2_history(changes))
    stored = warehouse.table("fact_ad_hourly").select(*expected.columns)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).count() == 0


def test_bid_changes_are_compared_within_their_neighbours(spark):
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda hours: start + dt.timedelta(hours=hours)
    bids = [(1, 0, 10), (2, 200, 10), (3, 300, None), (4, 350, 20), (5, 900, 30)]
    history = spark.createDataFrame([(7, v, at(h), bid) for v, h, bid in bids] + [(8, 1, at(0), 5), (8, 2, at(9), 6)],
                                    "campaign_id BIGINT, version INT, valid_from TIMESTAMP, bid_micros BIGINT")
    clicks = {h: h % 5 for h in range(0, 800, 3)}
    hours = spark.createDataFrame([(7, at(h), 10, c, 2 * c) for h, c in clicks.items()],
                                  "campaign_id BIGINT, hour_start TIMESTAMP, impressions BIGINT, clicks BIGINT, "
                                  "spend_micros BIGINT")
    expected = {(8, 2): (5, 6, 0, 0, 0, 0, 0, 0, 0, 0, None)}
    for version, old, new, low, middle, high in [(3, 10, None, 132, 300, 350), (4, None, 20, 300, 350, 518),
                                                 (5, 20, 30, 732, 900, 1068)]:
        sides = [[c for h, c in clicks.items() if a <= h < b] for a, b in ((low, middle), (middle, high))]
        sums = [x for side in sides for x in (len(side), 10 * len(side), sum(side), 2 * sum(side))]
        change = sums[6] / sums[4] / (sums[2] / sums[0]) - 1 if sums[4] else None
        expected[7, version] = (old, new, *sums, change and round(change, 9))
    got = {(r[0], r[1]): (*r[3:13], r[13] and round(r[13], 9)) for r in ad_ops.bid_change_impact(history, hours).collect()}
    assert got == expected
