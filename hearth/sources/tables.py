"""Reading raw tables: one Parquet table per name under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table as a lazy DataFrame; filters and projections applied later
    are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


def scan_filtered(
    spark: SparkSession, path: str, columns: Sequence[str], predicate: Column | str | None = None
) -> DataFrame:
    """Chosen columns and rows of a stored table; both reach the scan as
    ``ReadSchema`` and ``PushedFilters``."""
    df = spark.read.parquet(path)
    if predicate is not None:
        df = df.where(predicate)
    return df.select(*columns)


def scan_union_by_name(spark: SparkSession, paths: Sequence[str], target: StructType) -> DataFrame:
    """Read files whose column set, order and types drift, reconciling by name.

    Files are grouped by their own schema (read per file, so no merge of
    conflicting types is attempted), each group is cast to ``target`` by
    column name with absent columns as NULL, and the groups are unioned.
    Text that does not read as the target type becomes NULL instead of failing.
    """
    groups: dict[str, list[str]] = {}
    schemas: dict[str, StructType] = {}
    for p in paths:
        s = spark.read.parquet(p).schema
        k = s.json()
        groups.setdefault(k, []).append(p)
        schemas[k] = s
    frames = []
    for k, ps in groups.items():
        df = spark.read.parquet(*ps)
        have = {f.name.lower(): f for f in schemas[k].fields}
        cols = []
        for f in target.fields:
            src = have.get(f.name.lower())
            if src is None:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            elif src.dataType == f.dataType:
                cols.append(F.col(f"`{src.name}`").alias(f.name))
            else:
                cols.append(F.col(f"`{src.name}`").try_cast(f.dataType).alias(f.name))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_if_exists(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing
    has been written there yet.  Other read failures propagate."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
