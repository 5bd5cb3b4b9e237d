"""Runnable jobs over a folder of raw tables.

Each ``build_*`` function takes a session and the folder that holds the raw
tables (one Parquet table per name) and returns the model as a lazy
DataFrame.  Staged inputs are recomputed from the raw tables inside each
plan, so Catalyst sees the whole lineage and prunes columns and rows down to
the scans.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import incremental as inc
from hearth.operators.bucketed import BucketedTable
from hearth.operators.relational import union_by_name
from hearth.plans import budget as bud
from hearth.plans import calendar as cal
from hearth.plans import enrich
from hearth.plans import finance as fin
from hearth.plans import household
from hearth.plans import location as loc
from hearth.plans import notes
from hearth.plans import work_hours as wh
from hearth.session import checkpoint_dir, job_threads, scratch_dir, start_job
from hearth.sources.sinks import publish, published_path
from hearth.sources.tables import read_table


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- calendar


def build_calendar_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw calendar for the pinned range, written as the raw calendar table."""
    out = cal.calendar_from_tables(spark, root)
    path = scratch_dir(spark, "calendar")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_holiday_dates(spark: SparkSession, root: str) -> DataFrame:
    """Holidays of the calendar's years from the rule table."""
    return cal.holiday_dates(_raw(spark, root, "holiday_rules"), cal.CALENDAR_START.year, cal.CALENDAR_END.year)


def build_dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension, newest day first."""
    return cal.dim_calendar(cal.calendar_from_tables(spark, root)).orderBy(F.col("date_actual").desc())


def build_stage_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Merge a new calendar run into the stored one and store the result.

    The stored calendar is the run of an earlier year (2018-2024); the new
    run covers 2019-2025.  The merge is written to a new folder, never over
    its own input."""
    rules = _raw(spark, root, "holiday_rules")
    stored_path = scratch_dir(spark, "calendar-stored")
    cal.calendar(spark, rules, dt.date(2018, 1, 1), dt.date(2024, 12, 31)).write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    batch = cal.calendar(spark, rules, cal.CALENDAR_START, cal.CALENDAR_END)
    merged_path = scratch_dir(spark, "calendar-merged")
    cal.merge_calendar(stored, batch).write.parquet(merged_path)
    return spark.read.parquet(merged_path)


# ---------------------------------------------------------------- finance


def staged_postings(spark: SparkSession, root: str) -> DataFrame:
    return fin.stage_postings(_raw(spark, root, "bank_postings"))


def staged_receipts(spark: SparkSession, root: str) -> DataFrame:
    return fin.stage_receipts(_raw(spark, root, "store_receipts"))


def build_stage_postings(spark: SparkSession, root: str) -> DataFrame:
    """Typed postings, stored as the staged table."""
    path = scratch_dir(spark, "stage-postings")
    staged_postings(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def build_stage_receipts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Newest version of each receipt, typed, merged into the table at
    ``store``: a receipt of this run replaces its stored rows.  Without
    ``store`` a new table is begun."""
    table = BucketedTable(spark, store or scratch_dir(spark, "stage-receipts"), ["receipt_id"])
    batch = staged_receipts(spark, root)
    merged = table.merge(batch)
    return batch if merged is None else merged


def build_stage_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    return fin.stage_receipt_lines(_raw(spark, root, "store_receipts"))


def build_receipt_matches(spark: SparkSession, root: str) -> DataFrame:
    return fin.match_receipts(staged_receipts(spark, root), staged_postings(spark, root))


def build_dim_category(spark: SparkSession, root: str) -> DataFrame:
    return fin.dim_category(staged_postings(spark, root))


def _fct_postings(spark: SparkSession, root: str) -> DataFrame:
    postings = staged_postings(spark, root)
    receipts = staged_receipts(spark, root)
    return fin.fct_postings(postings, fin.match_receipts(receipts, postings), receipts)


def build_fct_postings(spark: SparkSession, root: str) -> DataFrame:
    return _fct_postings(spark, root)


def _actuals(spark: SparkSession, root: str, spec: fin.LedgerSpec = fin.LedgerSpec()) -> DataFrame:
    postings = staged_postings(spark, root)
    dim_cal = cal.dim_calendar(cal.calendar_from_tables(spark, root))
    return fin.actuals(_fct_postings(spark, root), dim_cal, fin.dim_category(postings), spec)


def build_actuals(spark: SparkSession, root: str) -> DataFrame:
    """The published ledger of the household account, newest first."""
    stored = publish(_actuals(spark, root), published_path(spark, "actuals"))
    # The ledger's own order, reversed: each balance follows from the next row's.
    rest = [F.col(c).desc_nulls_first() for c in fin.LEDGER_COLUMNS if c != "date_actual"]
    return stored.orderBy(F.col("date_actual").desc_nulls_last(), *rest)


def build_all_accounts_ledger(spark: SparkSession, root: str) -> DataFrame:
    return fin.all_accounts_ledger(staged_postings(spark, root))


def build_merchant_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    postings = staged_postings(spark, root)
    receipts = staged_receipts(spark, root)
    return fin.merchant_monthly_spend(fin.match_receipts(receipts, postings), receipts, postings)


def build_unmatched_receipts(spark: SparkSession, root: str) -> DataFrame:
    postings = staged_postings(spark, root)
    receipts = staged_receipts(spark, root)
    return fin.unmatched_receipts(receipts, fin.match_receipts(receipts, postings))


def build_product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return fin.product_price_history(_raw(spark, root, "store_receipts"))


# ---------------------------------------------------------------- budget


def staged_budget(spark: SparkSession, root: str) -> DataFrame:
    return bud.stage_budget(_raw(spark, root, "budget_sheet"))


def build_stage_budget(spark: SparkSession, root: str) -> DataFrame:
    return staged_budget(spark, root)


def build_stage_budget_pages(spark: SparkSession, root: str) -> DataFrame:
    return bud.stage_budget_pages(_raw(spark, root, "budget_pages"))


def build_fct_budget(spark: SparkSession, root: str) -> DataFrame:
    return bud.fct_budget(staged_budget(spark, root))


def _budget_report(spark: SparkSession, root: str) -> DataFrame:
    dim_cal = cal.dim_calendar(cal.calendar_from_tables(spark, root))
    return bud.budget_report(
        bud.fct_budget(staged_budget(spark, root)), dim_cal, fin.dim_category(staged_postings(spark, root))
    )


def build_budget_report(spark: SparkSession, root: str) -> DataFrame:
    """The published monthly budget."""
    return publish(_budget_report(spark, root), published_path(spark, "budget"))


def build_budget_vs_actuals(spark: SparkSession, root: str) -> DataFrame:
    return bud.budget_vs_actuals(staged_budget(spark, root), staged_postings(spark, root))


# ---------------------------------------------------------------- location


def staged_positions(spark: SparkSession, root: str, entity: str = loc.TRACKED_DEVICE) -> DataFrame:
    return loc.stage_positions(_raw(spark, root, "device_states"), entity)


def build_stage_positions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Staged positions of the tracked device, merged into the table at
    ``store``: a coordinate pair of this run replaces its stored rows.  Without
    ``store`` a new table is begun."""
    table = BucketedTable(spark, store or scratch_dir(spark, "stage-positions"), ["latitude_degrees", "longitude_degrees"])
    batch = staged_positions(spark, root)
    merged = table.merge(batch)
    return batch if merged is None else merged


def build_fct_positions(spark: SparkSession, root: str) -> DataFrame:
    return loc.fct_positions(staged_positions(spark, root))


def build_fct_positions_by_device(spark: SparkSession, root: str) -> DataFrame:
    return loc.fct_positions_by_device(_raw(spark, root, "device_states"))


def build_place_visits(spark: SparkSession, root: str) -> DataFrame:
    return loc.place_visits(_raw(spark, root, "device_states"))


def build_step_distance(spark: SparkSession, root: str) -> DataFrame:
    return loc.step_distance(staged_positions(spark, root))


def build_time_per_place(spark: SparkSession, root: str) -> DataFrame:
    return loc.time_per_place(loc.fct_positions(staged_positions(spark, root)))


def _locations(spark: SparkSession, root: str) -> DataFrame:
    return loc.dim_location(staged_positions(spark, root), _raw(spark, root, "geo_addresses"))


def build_locations_report(spark: SparkSession, root: str) -> DataFrame:
    """The published location dimension (the input of address enrichment)."""
    return publish(_locations(spark, root), published_path(spark, "location"))


def _positions_report(spark: SparkSession, root: str) -> DataFrame:
    facts = loc.fct_positions(staged_positions(spark, root))
    dim_cal = cal.dim_calendar(cal.calendar_from_tables(spark, root))
    return loc.positions_report(facts, _locations(spark, root), dim_cal, cal.dim_time(spark))


def build_positions_report(spark: SparkSession, root: str) -> DataFrame:
    """The published positions."""
    return publish(_positions_report(spark, root), published_path(spark, "positions"))


def build_nearest_address(spark: SparkSession, root: str) -> DataFrame:
    return loc.nearest_address(staged_positions(spark, root), _raw(spark, root, "address_points"))


def build_geofence_labels(spark: SparkSession, root: str) -> DataFrame:
    return loc.geofence_labels(staged_positions(spark, root), _raw(spark, root, "zones"))


def build_pending_points(spark: SparkSession, root: str) -> DataFrame:
    return loc.pending_points(staged_positions(spark, root), _raw(spark, root, "geo_addresses"))


def build_stage_addresses(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, "geo_addresses")


def build_stage_zones(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, "zones").select("id", "name", "latitude", "longitude", "radius")


def build_positions_keyed_replace(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Stage the states landed before ``cutoff`` as the stored table, then
    merge the later states in as a batch keyed on the coordinate pair; the
    merge is written to a new folder."""
    states = _raw(spark, root, "device_states")
    stored_path = scratch_dir(spark, "positions-stored")
    loc.stage_positions(states.where(F.col("load_date") < F.lit(cutoff))).write.parquet(stored_path)
    batch = loc.stage_positions(states.where(F.col("load_date") >= F.lit(cutoff)))
    merged_path = scratch_dir(spark, "positions-merged")
    loc.merge_positions(spark.read.parquet(stored_path), batch).write.parquet(merged_path)
    return spark.read.parquet(merged_path)


def build_missing_days(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 20)) -> DataFrame:
    return inc.missing_days(_raw(spark, root, "device_states").select("load_date"), "load_date", as_of, 30)


def build_address_lookup_load(spark: SparkSession, root: str, run_day: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Resolve the tracked points that have no lookup yet by their nearest
    registered address and append them, as the run day's partition, to a
    copy of the lookups; returns the appended lookups."""
    lookups_path = scratch_dir(spark, "address-lookups")
    _raw(spark, root, "geo_addresses").write.partitionBy("lookup_date").parquet(lookups_path)
    return enrich.enrich_addresses(
        spark, staged_positions(spark, root), lookups_path, _raw(spark, root, "address_points"), run_day
    )


# ---------------------------------------------------------------- work hours


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root, "hour_cells")


def build_consultancy_hours_detail(spark: SparkSession, root: str) -> DataFrame:
    return wh.section_detail(_cells(spark, root), "consultancy")


def build_presales_hours_detail(spark: SparkSession, root: str) -> DataFrame:
    return wh.section_detail(_cells(spark, root), "presales")


def build_development_hours_detail(spark: SparkSession, root: str) -> DataFrame:
    return wh.section_detail(_cells(spark, root), "development")


def build_management_hours_detail(spark: SparkSession, root: str) -> DataFrame:
    return wh.section_detail(_cells(spark, root), "management")


def build_hours_overview(spark: SparkSession, root: str) -> DataFrame:
    """The overview of every document, published with the list of documents
    that repeat a key (``hours_overview_errors``)."""
    entries = wh.overview_entries(_cells(spark, root))
    publish(wh.repeated_overview_keys(entries), published_path(spark, "hours_overview_errors"))
    return wh.hours_overview(entries)


def build_stage_vacation_hours(spark: SparkSession, root: str) -> DataFrame:
    return wh.stage_vacation_hours(_cells(spark, root))


def build_fct_vacation_days(spark: SparkSession, root: str) -> DataFrame:
    return wh.fct_vacation_days(wh.stage_vacation_hours(_cells(spark, root)))


def _vacation_report(spark: SparkSession, root: str) -> DataFrame:
    facts = wh.fct_vacation_days(wh.stage_vacation_hours(_cells(spark, root)))
    return wh.vacation_report(facts, cal.dim_calendar(cal.calendar_from_tables(spark, root)))


def build_vacation_report(spark: SparkSession, root: str) -> DataFrame:
    """The published December vacation days, by date."""
    return publish(_vacation_report(spark, root), published_path(spark, "vacation_days")).orderBy("date_actual")


# ---------------------------------------------------------------- notes


def build_stage_commits(spark: SparkSession, root: str) -> DataFrame:
    return notes.stage_commits(_raw(spark, root, "note_commits"))


def build_diff_lines(spark: SparkSession, root: str) -> DataFrame:
    return notes.diff_lines(_raw(spark, root, "note_files"))


def build_done_lines(spark: SparkSession, root: str) -> DataFrame:
    return notes.done_lines(_raw(spark, root, "note_files"))


# ---------------------------------------------------------------- across sources


def build_task_history(spark: SparkSession, root: str) -> DataFrame:
    return household.task_history(*[_raw(spark, root, t) for t in ("task_events", "task_items", "task_projects")])


def build_day_summary(spark: SparkSession, root: str) -> DataFrame:
    cells = _cells(spark, root)
    return household.day_summary(
        cal.dim_calendar(cal.calendar_from_tables(spark, root)),
        staged_postings(spark, root),
        staged_receipts(spark, root),
        build_fct_positions(spark, root),
        [wh.section_detail(cells, s) for s in ("consultancy", "presales", "development", "management")],
        build_fct_vacation_days(spark, root),
        _raw(spark, root, "task_events"),
        _raw(spark, root, "note_commits"),
    )


# Fact columns and the dimension keys that they point to.
LINKS = [
    ("fct_postings", "calendar_posting_id", "dim_calendar", "calendar_id"),
    ("fct_budget", "calendar_id", "dim_calendar", "calendar_id"),
    ("fct_positions", "event_date_id", "dim_calendar", "calendar_id"),
    ("fct_vacation_days", "calendar_id", "dim_calendar", "calendar_id"),
    ("fct_postings", "time_posting_id", "dim_time", "time_id"),
    ("fct_positions", "event_time_id", "dim_time", "time_id"),
    ("fct_postings", "category_id", "dim_category", "category_id"),
    ("fct_budget", "category_id", "dim_category", "category_id"),
    ("fct_positions", "location_id", "locations_report", "location_id"),
]


def build_warehouse_checks(spark: SparkSession, root: str) -> DataFrame:
    """For each link of the star schema, the fact rows that find no dimension
    row and those that would multiply."""
    tables = {
        "fct_postings": _fct_postings(spark, root),
        "fct_budget": build_fct_budget(spark, root),
        "fct_positions": build_fct_positions(spark, root),
        "fct_vacation_days": build_fct_vacation_days(spark, root),
        "dim_calendar": cal.dim_calendar(cal.calendar_from_tables(spark, root)),
        "dim_time": cal.dim_time(spark),
        "dim_category": build_dim_category(spark, root),
        "locations_report": _locations(spark, root),
    }
    return union_by_name(household.link_check(tables[f], f, c, tables[d], d, k) for f, c, d, k in LINKS)


# ---------------------------------------------------------------- bookmarks


def build_high_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest landing or record time stored per incrementally loaded source."""
    return inc.watermarks_table(
        spark,
        [
            ("store_receipts", f"{root}/store_receipts.parquet", F.col("archive_modified_at"), True),
            ("hour_cells", f"{root}/hour_cells.parquet", F.col("object_modified_at"), True),
            ("note_commits", f"{root}/note_commits.parquet", F.col("committer_date"), False),
            (
                "device_states",
                f"{root}/device_states.parquet",
                F.make_timestamp(
                    F.year("load_date"), F.month("load_date"), F.dayofmonth("load_date"),
                    F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
                ),
                False,
            ),
        ],
    )


# ---------------------------------------------------------------- whole build

def build_warehouse(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Rebuild the staged tables, marts and the five published tables from
    the raw tables under ``root`` into ``out_root`` and return one row per
    written table with its row count (each count a distributed aggregate).
    Each model reads the stored tables above it, so that nothing is computed
    twice and every plan stays small; models that need none of each other are
    built side by side."""
    checkpoint_dir(spark)
    raw = lambda name: _raw(spark, root, name)
    models = {
        "stage_postings": lambda t: staged_postings(spark, root),
        "stage_receipts": lambda t: staged_receipts(spark, root),
        "stage_receipt_lines": lambda t: fin.stage_receipt_lines(raw("store_receipts")),
        "stage_budget": lambda t: staged_budget(spark, root),
        "stage_budget_pages": lambda t: bud.stage_budget_pages(raw("budget_pages")),
        "stage_positions": lambda t: staged_positions(spark, root),
        "stage_addresses": lambda t: build_stage_addresses(spark, root),
        "stage_zones": lambda t: build_stage_zones(spark, root),
        "stage_vacation_hours": lambda t: wh.stage_vacation_hours(_cells(spark, root)),
        "stage_commits": lambda t: build_stage_commits(spark, root),
        "done_lines": lambda t: build_done_lines(spark, root),
        "stage_calendar": lambda t: cal.calendar_from_tables(spark, root),
        "dim_calendar": lambda t: cal.dim_calendar(t("stage_calendar")),
        "dim_time": lambda t: cal.dim_time(spark),
        "dim_category": lambda t: fin.dim_category(t("stage_postings")),
        "receipt_matches": lambda t: fin.match_receipts(t("stage_receipts"), t("stage_postings")),
        "fct_postings": lambda t: fin.fct_postings(t("stage_postings"), t("receipt_matches"), t("stage_receipts")),
        "fct_budget": lambda t: bud.fct_budget(t("stage_budget")),
        "fct_positions": lambda t: loc.fct_positions(t("stage_positions")),
        "fct_vacation_days": lambda t: wh.fct_vacation_days(t("stage_vacation_hours")),
        "published_actuals": lambda t: fin.actuals(t("fct_postings"), t("dim_calendar"), t("dim_category")),
        "published_budget": lambda t: bud.budget_report(t("fct_budget"), t("dim_calendar"), t("dim_category")),
        "published_location": lambda t: loc.dim_location(t("stage_positions"), t("stage_addresses")),
        "published_positions": lambda t: loc.positions_report(
            t("fct_positions"), t("published_location"), t("dim_calendar"), t("dim_time")
        ),
        "published_vacation_days": lambda t: wh.vacation_report(t("fct_vacation_days"), t("dim_calendar")),
    }
    stored: dict[str, Future] = {}
    table = lambda name: stored[name].result()
    build = lambda name: publish(models[name](table), f"{out_root.rstrip('/')}/{name}")
    with job_threads() as threads:
        # A model comes after those it reads, so the first unfinished one never waits.
        for name in models:
            stored[name] = start_job(spark, threads, build, name)
    return union_by_name(
        table(name).groupBy().count().select(F.lit(name).alias("table"), F.col("count").alias("rows")) for name in models
    )


def build_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild everything from the raw tables into a fresh folder."""
    return build_warehouse(spark, root, scratch_dir(spark, "warehouse"))
