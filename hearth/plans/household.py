"""Models across the household's sources: the task history, one summary row
per day, and a check of the star schema's links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.dates import utc_wall_clock

MICROS_PER_DAY = 86_400_000_000


def task_events_once(events: DataFrame) -> DataFrame:
    """Events about tasks; an event that came on two pages counts once."""
    return events.where(F.col("object_type") == "item").dropDuplicates(["id"])


def task_history(events: DataFrame, items: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per task, open or gone: text, project, when it was added, and
    how often and when last it was completed.

    What the open task says wins; for tasks that are gone, the latest event
    that carries a value does (ties: the greatest event id).  A project that no
    longer exists has no name.
    """
    log = task_events_once(events).withColumn("_at", F.col("event_date").try_cast("timestamp"))

    def latest(column: str) -> Column:
        said = F.when(F.col(column).isNotNull(), F.struct("_at", "id", column))
        return F.max(said)[column]

    def times(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("_at"))

    logged = log.groupBy("object_id").agg(
        latest("extra_data_content").alias("_content"),
        latest("parent_project_id").alias("_project"),
        F.min(times("added")).alias("_added"),
        F.count_if(F.col("event_type") == "completed").alias("_completions"),
        F.max(times("completed")).alias("last_completed_at"),
    )
    open_items = items.select(
        F.col("id").alias("_item"), "content", "project_id", "is_completed", F.col("created_at").try_cast("timestamp").alias("_created")
    )
    tasks = logged.join(open_items, F.col("object_id") == F.col("_item"), "full").select(
        F.coalesce("object_id", "_item").alias("task_id"),
        F.coalesce("content", "_content").alias("content"),
        F.coalesce("project_id", "_project").alias("project_id"),
        F.coalesce("_added", "_created").alias("added_at"),
        F.coalesce("_completions", F.lit(0)).cast("bigint").alias("completions"),
        "last_completed_at",
        (F.col("_item").isNotNull() & ~F.coalesce("is_completed", F.lit(False))).alias("is_open"),
    )
    names = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return tasks.join(names, "project_id", "left").select(
        "task_id", "content", "project_id", "project_name", "added_at", "completions", "last_completed_at", "is_open"
    )


def _utc_day(instant: str) -> Column:
    """Date of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(instant)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_summary(
    dim_cal: DataFrame,
    postings: DataFrame,
    receipts: DataFrame,
    positions: DataFrame,
    hours: Sequence[DataFrame],
    vacation: DataFrame,
    events: DataFrame,
    commits: DataFrame,
) -> DataFrame:
    """One row per calendar day with what each source says about it.

    Every source is first reduced to one row per day, so no source multiplies
    another's figures; a day without anything has zeros.  ``positions`` and
    ``vacation`` are facts keyed by calendar id, ``hours`` the detail tables of
    worked hours.  Hours with an unreadable date or number are left out.
    """
    worked = hours[0].select("Date", "Hours")
    for more in hours[1:]:
        worked = worked.unionByName(more.select("Date", "Hours"))
    number = F.col("Hours").try_cast("double")
    per_day = [
        postings.where(F.col("category_type") == "Expense")
        .groupBy(F.to_date("posting_at").alias("_day"))
        .agg((-F.sum("amount")).alias("spent")),
        receipts.groupBy(F.to_date("purchase_at").alias("_day")).agg(F.count_distinct("receipt_id").alias("receipts")),
        worked.where(~F.isnan(F.coalesce(number, F.lit(float("nan")))))
        .groupBy(F.try_to_date(F.substring("Date", 1, 10), "yyyy-MM-dd").alias("_day"))
        .agg(F.sum(number).alias("hours_worked")),
        task_events_once(events)
        .where(F.col("event_type") == "completed")
        .groupBy(F.to_date(utc_wall_clock("event_date")).alias("_day"))
        .agg(F.count("*").alias("tasks_completed")),
        commits.groupBy(_utc_day("committer_date").alias("_day")).agg(F.count_distinct("hash").alias("commits")),
    ]
    at_home = (
        positions.where(F.col("known_location") == "Home")
        .groupBy(F.col("event_date_id").alias("calendar_id"))
        .agg(F.sum("duration_minutes").alias("minutes_home"))
    )
    days = dim_cal.select("calendar_id", "date_actual", "is_working_day", "holiday", F.to_date("date_actual").alias("_day"))
    for source in per_day:
        days = days.join(source, "_day", "left")
    days = days.join(at_home, "calendar_id", "left").join(
        vacation.select("calendar_id", F.lit(True).alias("vacation")).distinct(), "calendar_id", "left"
    )

    def filled(name: str, kind: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return days.select(
        "date_actual", "is_working_day", "holiday", filled("spent", "decimal(38,2)"), filled("receipts", "bigint"),
        filled("minutes_home", "bigint"), filled("hours_worked", "double"),
        F.coalesce("vacation", F.lit(False)).alias("vacation"), filled("tasks_completed", "bigint"), filled("commits", "bigint"),
    )


def link_check(fact: DataFrame, fact_name: str, column: str, dimension: DataFrame, dimension_name: str, key: str) -> DataFrame:
    """One row: how many rows the fact has, how many find no dimension row by
    ``column`` and how many find more than one.  Both sides are counted per key
    before they meet, so a frequent key is one row in the join."""
    facts = fact.groupBy(F.col(column).alias("_key")).agg(F.count("*").alias("_rows"))
    members = dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_member")).agg(F.count("*").alias("_times"))
    met = facts.join(members, F.col("_key") == F.col("_member"), "left")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")

    return met.agg(
        rows_where(F.lit(True)).alias("fact_rows"),
        rows_where(F.col("_times").isNull()).alias("unmatched"),
        rows_where(F.col("_times") > 1).alias("multiplied"),
    ).select(
        F.lit(fact_name).alias("fact"), F.lit(column).alias("fact_column"), F.lit(dimension_name).alias("dimension"),
        "fact_rows", "unmatched", "multiplied",
    )
