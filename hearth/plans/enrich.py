"""Incremental address enrichment: resolve only the tracked points that have
no address lookup yet and append them to the lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from hearth.plans import location as loc
from hearth.session import cut_lineage
from hearth.sources.sinks import append_partitioned
from hearth.sources.tables import read_if_exists

LOOKUP_SCHEMA = StructType(
    [StructField("latitude_degrees", DoubleType()), StructField("longitude_degrees", DoubleType())]
    + [
        StructField(f, DoubleType() if f == "adgangspunkt_hoejde" else StringType())
        for f in loc.ADDRESS_FIELDS
    ]
    + [StructField("lookup_date", DateType())]
)


def enrich_addresses(
    spark: SparkSession,
    positions: DataFrame,
    lookups_path: str,
    addresses: DataFrame,
    run_day: dt.date,
) -> DataFrame:
    """Append nearest-address lookups for the pending points to the lookup
    table at ``lookups_path`` (partitioned by ``lookup_date``) and return them.

    A lookup table that does not exist yet counts as empty.  With no pending
    point nothing is written.  The new rows are materialised before the
    append, so the job never writes into a folder it is still reading; a
    second run finds no pending point.
    """
    known = read_if_exists(spark, lookups_path, LOOKUP_SCHEMA)
    pending = loc.pending_points(positions, known)
    new = cut_lineage(loc.resolve_addresses(pending, addresses, run_day))
    if new.isEmpty():
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    append_partitioned(new, lookups_path, "lookup_date")
    return new
