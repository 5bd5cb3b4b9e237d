"""Tables that grow with the data must not be sent to every task, however small their files."""

from pyspark.sql import functions as F

from hearth.plans import finance, location


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_posting_facts_shuffle_postings_and_receipts(spark):
    key = F.col("id").cast("string")
    texts = ["description", "category", "currency", "comment"]
    postings = spark.range(3).select(
        key.alias("posting_id"), F.lit("1").alias("counter_posting_id"), F.concat(F.lit("account "), key).alias("account_name"),
        F.lit("2024-05-01 12:00:00").cast("timestamp_ntz").alias("posting_at"), *[key.alias(c) for c in texts],
        *[F.col("id").cast("decimal(19,2)").alias(c) for c in ("amount", "balance")],
    )
    matches = spark.range(1).select(key.alias("posting_id"), key.alias("receipt_id"))
    receipts = spark.range(2).select(*[key.alias(c) for c in ("receipt_id", "merchant_id", "merchant_address")])
    facts = finance.fct_postings(postings, matches, receipts)
    assert "BroadcastHashJoin" not in plan_of(facts)
    assert [r["counter_account_name"] for r in facts.collect()] == ["account 1"] * 3


def test_locations_shuffle_address_lookups(spark):
    points = spark.range(3).select(*[F.col("id").cast("double").alias(c) for c in ("latitude_degrees", "longitude_degrees")])
    lookups = points.where("latitude_degrees < 2").select("*", *[F.lit("x").alias(c) for c in location.ADDRESS_FIELDS])
    locations = location.dim_location(points, lookups)
    assert "BroadcastHashJoin" not in plan_of(locations)
    assert sorted(r["address_matched"] for r in locations.collect()) == [0, 1, 1]
