"""The choice of the item that all others of a bucket are compared with first."""

from tickwise.llm.links import hub_pairs, with_company


def test_variants_are_compared_with_their_original(spark):
    # made-up prefixes: item 1 has all shared shingles, each variant lacks another one
    rows = [(bucket, item, 10, 1) for item in range(1, 8) for bucket in range(6) if item == 1 or bucket != item - 2]
    buckets = spark.createDataFrame(rows, "bucket bigint, item bigint, size bigint, rows bigint")
    pairs = hub_pairs(with_company(buckets), 80, ("company", "rows")).collect()
    assert sorted((r.a, r.b) for r in pairs) == [(item, 1) for item in range(2, 8)]
