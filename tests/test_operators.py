"""Worked examples and brute-force checks of the operators.  All rows are
built by the tests; names and amounts are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearth.functions.dates import date_labels, minute_boundaries, utc_wall_clock
from hearth.functions.keys import surrogate_key
from hearth.operators.ordered import ordered_scan
from hearth.operators.spatial import nearest
from hearth.plans import finance as fin


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("Groceries", 55.5, 12.5), (None, None, None)], "c string, a double, b double")
    from pyspark.sql.types import DoubleType

    rows = df.select(
        surrogate_key("c").alias("k"), surrogate_key("a", "b", types=[DoubleType(), DoubleType()]).alias("p")
    ).collect()
    assert rows[0]["k"] == "7c3765bf72361083d820071fb21308a9"
    assert rows[0]["p"] == "f3d6a1563818981d50fa77b600c439e5"
    assert rows[1]["k"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_utc_wall_clock_and_minutes(spark):
    df = spark.createDataFrame(
        [("2024-01-01T10:00:00+02:00",), ("2024-01-01T10:00:00",), ("2023-01-01T15:37:57.288250+01:00",), ("junk",)],
        "s string",
    )
    got = [r[0] for r in df.select(utc_wall_clock("s")).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 10), dt.datetime(2023, 1, 1, 14, 37, 57, 288250)]
    assert got[3] is None
    t = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0, 59), dt.datetime(2024, 1, 1, 10, 1, 1), dt.datetime(2024, 1, 1, 10, 1, 59))],
        "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz",
    )
    assert t.select(minute_boundaries("a", "b"), minute_boundaries("b", "c")).first() == (1, 0)


def test_calendar_labels(spark):
    d = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),)], "d date")
    labels = date_labels(F.col("d"))
    rows = d.select(*[labels[k].alias(k) for k in labels]).collect()
    assert (rows[0]["iso_week_of_year"], rows[0]["iso_year"], rows[0]["year"], rows[0]["weekday_actual"]) == ("01", "2025", "2024", 1)
    assert (rows[1]["day_actual"], rows[1]["weekday_name_short"], rows[1]["iso_week_of_year"], rows[1]["iso_year"]) == ("3", "Sun", "53", "2020")


def test_matching_range_and_rank(spark):
    postings = spark.createDataFrame(
        [("p1", dt.datetime(2024, 3, 10), Decimal("-50.00")), ("p2", dt.datetime(2024, 3, 9, 12), Decimal("-70.00")),
         ("p3", dt.datetime(2024, 3, 10, 12), Decimal("-70.00"))],
        "posting_id string, posting_at timestamp_ntz, amount decimal(19,2)",
    )
    receipts = spark.createDataFrame(
        [("r1", dt.datetime(2024, 3, 4, 23, 59, 59), Decimal("50.00")), ("r2", dt.datetime(2024, 3, 5), Decimal("50.00")),
         ("r3", dt.datetime(2024, 3, 11), Decimal("50.00")), ("r4", dt.datetime(2024, 3, 11, 0, 0, 1), Decimal("50.00")),
         ("r5", dt.datetime(2024, 3, 10, 9), Decimal("70.00")), ("r5", dt.datetime(2024, 3, 10, 9), Decimal("70.00"))],
        "receipt_id string, purchase_at timestamp_ntz, price_amount decimal(18,2)",
    )
    got = sorted(map(tuple, fin.match_receipts(receipts, postings).collect()))
    assert got == [("r2", "p1"), ("r3", "p1"), ("r5", "p2")]
    assert got == sorted(map(tuple, fin.match_receipts_band(receipts, postings).collect()))


def test_matching_equals_band_join_on_random_rows(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    postings = [(f"p{i}", base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 40, 30)), Decimal(-rnd.choice([10, 20, 30]))) for i in range(300)]
    receipts = [(f"r{i}", base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 40, 30)), Decimal(rnd.choice([10, 20, 30]))) for i in range(300)]
    p = spark.createDataFrame(postings, "posting_id string, posting_at timestamp_ntz, amount decimal(19,2)")
    r = spark.createDataFrame(receipts, "receipt_id string, purchase_at timestamp_ntz, price_amount decimal(18,2)")
    assert sorted(map(tuple, fin.match_receipts(r, p).collect())) == sorted(map(tuple, fin.match_receipts_band(r, p).collect()))


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_ordered_scan_equals_window(spark, parts):
    rnd = random.Random(parts)
    rows = [
        (rnd.choice(["a", "b", None, "hot", "hot", "hot"]), rnd.choice([None, *range(20)]), i, Decimal(rnd.randint(-500, 500)) / 100)
        for i in range(2000)
    ]
    df = spark.createDataFrame(rows, "g string, t int, id int, v decimal(10,2)")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = ordered_scan(df, order, by=["g"], seq="seq", sums={"bal": "v"}, lags={"prev": "id"}, num_partitions=parts)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "*",
        F.row_number().over(w).alias("seq"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)").alias("bal"),
        F.lag("id").over(w).alias("prev"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    glob_scan = ordered_scan(df, order, seq="seq", sums={"bal": "v"}, num_partitions=parts)
    wg = Window.orderBy(*order)
    want_g = df.select("*", F.row_number().over(wg).alias("seq"), F.sum("v").over(wg.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)").alias("bal"))
    assert sorted(map(tuple, glob_scan.collect()), key=str) == sorted(map(tuple, want_g.collect()), key=str)


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_running_minimum_equals_window(spark, batch):
    rnd = random.Random(4)
    rows = [(rnd.choice(["a", None, "hot", "hot"]), i, rnd.choice([None, "é", "Z", "", *map(str, range(500))])) for i in range(900)]
    df = spark.createDataFrame([*rows, ("nothing", 1, None), ("nothing", 2, None)], "g string, id int, name string")
    want = df.withColumn("low", F.min("name").over(Window.partitionBy("g").orderBy(F.desc("id"))))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = ordered_scan(df, [F.desc("id")], by=["g"], mins={"low": "name"}, num_partitions=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_ordered_scan_takes_dates_of_all_years(spark):
    days = ["0001-01-01", "1582-10-15", "1677-01-01", "2024-02-29", "2262-12-31", "9999-12-31", None]
    df = spark.createDataFrame([(k, d) for k, d in enumerate(days)], "id int, text string")
    df = df.select("id", F.col("text").cast("date").alias("day"), F.to_timestamp_ntz("text").alias("at"), F.lit(Decimal("1.50")).alias("v"))
    got = ordered_scan(df, [F.col("at").asc_nulls_last()], seq="seq", sums={"bal": "v"}, lags={"before": "at", "last_day": "day"}, num_partitions=3)
    text = [tuple(r) for r in got.select("id", "seq", "bal", *[F.col(c).cast("string") for c in ("day", "before", "last_day")]).orderBy("id").collect()]
    before = [None, *days[:-1]]
    assert text == [(k, k + 1, Decimal("1.50") * (k + 1), d, b and b + " 00:00:00", b) for k, (d, b) in enumerate(zip(days, before))]


def test_ledger_plan_has_no_cartesian_or_python_rows(spark):
    import support
    from hearth.plans import warehouse

    plan = warehouse._actuals(spark, support.sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns(spark):
    import support

    df = fin.stage_postings(spark.read.parquet(support.sf_dir("sf0.001") + "/bank_postings.parquet")).select("posting_id", "amount")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Id:string,Amount:double>" in plan


def test_nearest_address_of_no_points_is_empty(spark):
    from hearth.operators.spatial import nearest

    points = spark.createDataFrame([], "latitude_degrees double, longitude_degrees double")
    places = spark.createDataFrame([(1, 55.0, 11.0)], "address_id long, latitude double, longitude double")
    assert nearest(points, places).count() == 0


def test_ledger_is_published_newest_first_in_its_own_order(spark):
    from support import sf_dir

    from hearth.plans.warehouse import build_actuals

    rows = [r for r in build_actuals(spark, sf_dir("sf0.001")).collect() if r.date_actual]
    assert len(rows) > 100
    assert all(newer.balance == older.balance + newer.amount for newer, older in zip(rows, rows[1:]))


def test_receipts_among_many_postings_of_one_price_and_day(spark):
    rng = random.Random(5)
    day, micros = dt.datetime(2024, 3, 4), 86_400_000_000
    times = [0, micros - 1, *(rng.randrange(micros) for _ in range(400))]
    postings = spark.createDataFrame(
        [(f"{k:04}", day + dt.timedelta(microseconds=t), Decimal("-9.50")) for k, t in enumerate(times)],
        "posting_id string, posting_at timestamp_ntz, amount decimal(19,2)",
    )
    bought = [*times[:40], *(rng.randrange(micros) for _ in range(40))]
    receipts = spark.createDataFrame(
        [(f"r{k}", day + dt.timedelta(days=1, microseconds=t), Decimal("9.50")) for k, t in enumerate(bought)],
        "receipt_id string, purchase_at timestamp_ntz, price_amount decimal(18,2)",
    )
    got = dict(map(tuple, fin.match_receipts(receipts, postings).collect()))
    want = {f"r{k}": min((f"{n:04}" for n, p in enumerate(times) if p >= t), default=None) for k, t in enumerate(bought)}
    assert got == {k: v for k, v in want.items() if v}
