"""Location models: staged device positions, position facts, the location
dimension with addresses, reverse geocoding and the published reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hearth.functions.dates import minute_boundaries, utc_wall_clock
from hearth.functions.geo import haversine_m, speed_kmh
from hearth.functions.keys import date_key, surrogate_key, time_key
from hearth.operators.incremental import replace_by_key
from hearth.operators.ordered import ordered_scan
from hearth.operators.relational import left_lookup, missing_keys
from hearth.operators.spatial import nearest, within_distance

TRACKED_DEVICE = "device_tracker.family_phone"

POSITION_COLUMNS = [
    "create_at", "location", "latitude_degrees", "longitude_degrees", "course_degrees",
    "speed_meters_per_second", "altitude_meters", "gps_accuracy_meters", "vertical_accuracy_meters",
]

ADDRESS_FIELDS = [
    "adressebetegnelse", "vejstykke_navn", "husnr", "postnummer_nr", "postnummer_navn",
    "adgangspunkt_hoejde", "sogn_navn", "region_navn", "landsdel_navn", "retskreds_navn",
    "politikreds_navn", "storkreds_navn", "valglandsdel_navn",
]

# Position order: time, then coordinates, then the remaining columns.
POSITION_ORDER_COLUMNS = [
    "create_at", "latitude_degrees", "longitude_degrees", "location", "course_degrees",
    "speed_meters_per_second", "altitude_meters", "gps_accuracy_meters", "vertical_accuracy_meters",
]


def position_order():
    return [F.col(c).asc_nulls_last() for c in POSITION_ORDER_COLUMNS]


def _attr(name: str):
    return F.try_element_at(F.col("attributes"), F.lit(name))


def unpack_states(states: DataFrame) -> DataFrame:
    """Typed positions of states whose attributes hold both coordinates; the
    update time is converted to UTC wall-clock with microseconds."""
    has_point = _attr("latitude").isNotNull() & _attr("longitude").isNotNull()
    return states.where(has_point).select(
        "entity_id",
        utc_wall_clock("last_updated").alias("create_at"),
        F.col("state").alias("location"),
        _attr("latitude").try_cast(DoubleType()).alias("latitude_degrees"),
        _attr("longitude").try_cast(DoubleType()).alias("longitude_degrees"),
        _attr("course").try_cast(DoubleType()).alias("course_degrees"),
        _attr("speed").try_cast(DoubleType()).alias("speed_meters_per_second"),
        _attr("altitude").try_cast(DoubleType()).alias("altitude_meters"),
        _attr("gps_accuracy").alias("gps_accuracy_meters"),
        _attr("vertical_accuracy").alias("vertical_accuracy_meters"),
    )


def stage_positions(states: DataFrame, entity: str = TRACKED_DEVICE) -> DataFrame:
    """Positions of one tracked entity (exact id); repeats stay."""
    return unpack_states(states.where(F.col("entity_id") == F.lit(entity))).select(*POSITION_COLUMNS)


def merge_positions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Keyed replace on the coordinate pair: every stored row sharing a pair
    with the batch goes, every batch row (repeats too) comes in."""
    return replace_by_key(stored, batch, ["latitude_degrees", "longitude_degrees"])


def location_key():
    return surrogate_key(
        "latitude_degrees", "longitude_degrees", types=[DoubleType(), DoubleType()]
    )


def known_location(c="location"):
    """``not_home`` reads ``Unknown``, ``home`` reads ``Home``."""
    c = F.col(c)
    return F.when(c == "not_home", "Unknown").when(c == "home", "Home").otherwise(c)


def _facts(scanned: DataFrame, extra: list[str]) -> DataFrame:
    return scanned.select(
        *extra,
        location_key().alias("location_id"),
        "gps_accuracy_meters",
        date_key("create_at").alias("event_date_id"),
        time_key("create_at").alias("event_time_id"),
        minute_boundaries("_prev_at", "create_at").alias("duration_minutes"),
        speed_kmh("speed_meters_per_second").alias("speed_kilometers_per_hour"),
        "course_degrees",
        known_location().alias("known_location"),
    )


def fct_positions(positions: DataFrame) -> DataFrame:
    """Position facts in time order; ``duration_minutes`` counts minute
    boundaries since the previous fix (NULL on the first) and is credited
    to the later fix."""
    scanned = ordered_scan(positions, position_order(), lags={"_prev_at": "create_at"})
    return _facts(scanned, [])


def fct_positions_by_device(states: DataFrame, prefix: str = "device_tracker.") -> DataFrame:
    """Position facts of every tracker at once; the previous fix is the
    previous one of the same device."""
    pos = unpack_states(states.where(F.col("entity_id").startswith(prefix)))
    scanned = ordered_scan(pos, position_order(), by=["entity_id"], lags={"_prev_at": "create_at"})
    return _facts(scanned, ["entity_id"])


def place_visits(states: DataFrame, prefix: str = "device_tracker.") -> DataFrame:
    """Visits of every tracked device: one row for each longest run of fixes
    at one place (no place is a place of its own), with the times of its first
    and last fix and of the next visit's first.

    A fix is compared with the one before it; only those that begin a visit
    are kept, and a second pass from the newest back gives each visit what the
    following one knows.  Both passes split a busy device over many tasks.
    """
    fixes = unpack_states(states.where(F.col("entity_id").startswith(prefix))).select(
        "entity_id", known_location().alias("known_location"), "create_at"
    )
    order = [F.col("create_at").asc_nulls_last(), F.col("known_location").asc_nulls_last()]
    seen = ordered_scan(fixes, order, by=["entity_id"], seq="_n", lags={"_place": "known_location", "_at": "create_at"})
    first = seen.where((F.col("_n") == 1) | ~F.col("known_location").eqNullSafe(F.col("_place")))
    visits = ordered_scan(
        first, [F.col("_n").desc()], by=["entity_id"], seq="_back", lags={"left_at": "create_at", "_seen": "_at"}
    )
    newest = seen.groupBy("entity_id").agg(F.max_by("create_at", "_n").alias("_newest"))
    return visits.join(newest, "entity_id").select(
        "entity_id",
        "known_location",
        F.col("create_at").alias("arrived_at"),
        F.when(F.col("_back") == 1, F.col("_newest")).otherwise(F.col("_seen")).alias("last_seen_at"),
        "left_at",
    )


def step_distance(positions: DataFrame) -> DataFrame:
    """Metres from the previous fix's point (haversine), NULL on the first."""
    scanned = ordered_scan(
        positions, position_order(), lags={"_plat": "latitude_degrees", "_plon": "longitude_degrees"}
    )
    return scanned.select(
        "create_at",
        "latitude_degrees",
        "longitude_degrees",
        haversine_m("_plat", "_plon", "latitude_degrees", "longitude_degrees").alias("distance_meter"),
    )


def time_per_place(facts: DataFrame) -> DataFrame:
    """Minutes and fixes per place and day from the position facts."""
    return facts.groupBy("known_location", "event_date_id").agg(
        F.sum("duration_minutes").cast("bigint").alias("minutes"),
        F.count(F.lit(1)).cast("bigint").alias("fixes"),
    )


def distinct_points(positions: DataFrame) -> DataFrame:
    return positions.select("latitude_degrees", "longitude_degrees").distinct()


def dim_location(positions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct tracked coordinates with key, matched flag (1 when an
    address lookup has exactly these coordinates) and the address fields; a
    point with two addresses gives two rows.  Points are made distinct before
    the join so only one row per point is shuffled."""
    pts = distinct_points(positions)
    joined = left_lookup(
        pts, lookups, ["latitude_degrees", "longitude_degrees"], ["latitude_degrees", "longitude_degrees"],
        {"_matched_lat": "latitude_degrees", **{f: f for f in ADDRESS_FIELDS}},
        grows=True,
    )
    return joined.select(
        location_key().alias("location_id"),
        "latitude_degrees",
        "longitude_degrees",
        F.when(F.col("_matched_lat").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("address_matched"),
        *ADDRESS_FIELDS,
    ).distinct()


def positions_report(facts: DataFrame, locations: DataFrame, dim_cal: DataFrame, dim_tm: DataFrame) -> DataFrame:
    """Coordinates, place, date, clock time and minutes since the previous
    fix; the distance is fixed at 0.  Calendar and time of day are bounded
    and broadcast; the location dimension grows with the data and is not."""
    f = left_lookup(
        facts, locations, ["location_id"], ["location_id"],
        {"latitude": "latitude_degrees", "longitude": "longitude_degrees"},
        grows=True,
    )
    f = left_lookup(f, dim_cal, ["event_date_id"], ["calendar_id"], {"date_actual": "date_actual"}, broadcast=True)
    f = left_lookup(f, dim_tm, ["event_time_id"], ["time_id"], {"second_string": "second_string"}, broadcast=True)
    return f.select(
        "latitude",
        "longitude",
        F.col("known_location").alias("location_of_interest"),
        "date_actual",
        "second_string",
        "duration_minutes",
        F.lit(0).cast("int").alias("distance_meter"),
    )


def pending_points(positions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Tracked coordinates with no address lookup of exactly equal
    coordinates: the work list of the address enrichment."""
    return missing_keys(distinct_points(positions), lookups, ["latitude_degrees", "longitude_degrees"])


def nearest_address(positions: DataFrame, addresses: DataFrame) -> DataFrame:
    """The nearest registered address of every distinct tracked point."""
    best = nearest(distinct_points(positions), addresses)
    names = addresses.select("address_id", "adressebetegnelse")
    return best.join(names, "address_id").select(
        "latitude_degrees", "longitude_degrees", "address_id", "adressebetegnelse", "distance_meters"
    )


def resolve_addresses(points: DataFrame, addresses: DataFrame, lookup_date: dt.date) -> DataFrame:
    """Address lookups for ``points``: the queried coordinates, the nearest
    address's thirteen fields and the lookup day."""
    best = nearest(points, addresses)
    return best.join(addresses.select("address_id", *ADDRESS_FIELDS), "address_id").select(
        "latitude_degrees",
        "longitude_degrees",
        *ADDRESS_FIELDS,
        F.lit(lookup_date).alias("lookup_date"),
    )


def geofence_labels(positions: DataFrame, zones: DataFrame, meters: float = 100.0) -> DataFrame:
    """Each tracked point with every zone whose centre is strictly closer
    than ``meters`` (the zone's own radius is ignored), or ``'?'``."""
    labelled = within_distance(distinct_points(positions), zones, meters, keep=("name",))
    return labelled.select(
        "latitude_degrees", "longitude_degrees", F.coalesce("name", F.lit("?")).alias("location_of_interest")
    ).distinct()
