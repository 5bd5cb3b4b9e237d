"""Which pages to keep, judged by their URLs alone.

Stated rules decide where they fit.  For the other URLs, a tree of path
templates is grown for each host from all its URLs, with the ruled ones as
labels.  Level by level, segments that vary from page to page become a
wildcard, and branches that the rules treat alike are merged, by the bound
that state-merging learners of automata use.  A template goes if too few of
its labelled pages are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.relational import left_lookup
from hearth.session import scratch_dir

#: Path segments that tell templates apart; deeper pages share a template.
DEPTH = 4
#: A place in the path varies if it has so many values, each on fewer pages
#: than this on average.
VALUES, PAGES_A_VALUE = 8, 4
#: Two branches are alike if their shares differ by less than chance allows,
#: with this factor for a level of 5 percent: sqrt(ln(2 / 0.05) / 2).
BOUND = 1.358
#: A template goes if its share of allowed pages, with one page of each kind
#: added, is lower.
LEAST_ALLOWED = 0.2
#: Rows that the most frequent keys of a join may have in a broadcast.
COMMON = 1000


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL column; both
    are empty for NULL and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else NULL.  A rule
    such as ``("block", "net/es/")`` fits its host and all subdomains if the
    path starts with the rule's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _spread_lookup(rows: DataFrame, table: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Left join that fetches ``value``.  The rows of the ``COMMON`` keys with
    the greatest weight stay where they are, since those keys are broadcast;
    so no key of the shuffled rest has more than one in ``COMMON`` of all rows."""
    common = table.orderBy(F.desc(weight), *keys).limit(COMMON).select(*keys, F.struct(F.col(value).alias("v")).alias("_common"))
    near = rows.join(F.broadcast(common), keys, "left")
    near = near.withColumn("_far", F.when(F.col("_common").isNull(), F.col(keys[0])))
    joined = left_lookup(near, table, ["_far", *keys[1:]], keys, {"_value": value})
    return joined.withColumn(value, F.coalesce("_common.v", "_value")).drop("_common", "_far", "_value")


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_dir(df.sparkSession, "url-templates")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shape(path: Column) -> Column:
    """The path with each number as ``#``, cut at ``DEPTH`` segments."""
    return F.array_join(F.slice(F.split(F.regexp_replace(path, "[0-9]+", "#"), "/"), 2, DEPTH), "/")


def path_templates(pages: DataFrame) -> DataFrame:
    """``(host, shape, template, pages, allowed, blocked)`` for every path shape
    of each host.  ``pages`` has ``host``, ``path`` and ``verdict``, which is
    NULL where no rule fits."""
    count = lambda v: F.count(F.when(F.col("verdict") == v, 1))
    shapes = pages.groupBy("host", _shape(F.col("path")).alias("shape")).agg(
        F.count("*").alias("pages"), count("allow").alias("allowed"), count("block").alias("blocked")
    )
    sums = [F.sum(c).alias(c) for c in ("pages", "allowed", "blocked")]
    shapes = shapes.withColumn("template", F.lit(""))
    for depth in range(DEPTH):
        shapes = _stored(shapes.withColumn("part", F.get(F.split("shape", "/"), F.lit(depth))))
        branches = shapes.where("part is not null").groupBy("host", "template", "part").agg(*sums, F.count("*").alias("shapes"))
        nodes = branches.groupBy("host", "template").agg(F.count("*").alias("values"), *sums)
        nodes = nodes.select("host", "template", "values", F.struct("values", "pages", "allowed", "blocked").alias("node"))
        branches = _spread_lookup(branches, nodes, ["host", "template"], "node", "values")
        others = F.col("node.pages") - F.col("pages")
        varies = (F.col("node.values") >= VALUES) & (F.col("node.pages") < PAGES_A_VALUE * F.col("node.values"))
        alike = others > 0
        for kind in ("allowed", "blocked"):
            differ = F.abs(F.col(kind) / F.col("pages") - (F.col(f"node.{kind}") - F.col(kind)) / F.greatest(others, F.lit(1)))
            alike = alike & (differ < BOUND * (1 / F.sqrt("pages") + 1 / F.sqrt(F.greatest(others, F.lit(1)))))
        merged = branches.withColumn("step", F.when(varies | alike, F.lit("*")).otherwise(F.col("part")))
        shapes = _spread_lookup(shapes, merged, ["host", "template", "part"], "step", "shapes")
        shapes = shapes.withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), "step"), F.lit("")))).drop("part", "step")
    return _stored(shapes)


def rejected_shapes(templates: DataFrame) -> DataFrame:
    """``(host, shape, pages, rejected)`` of the path shapes whose template
    the rules mostly block."""
    purity = (F.sum("allowed") + 1) / (F.sum("allowed") + F.sum("blocked") + 2)
    bad = templates.groupBy("host", "template").agg(purity.alias("purity"), F.count("*").alias("shapes")).where(F.col("purity") < LEAST_ALLOWED)
    judged = _spread_lookup(templates, bad.withColumn("rejected", F.lit(True)), ["host", "template"], "rejected", "shapes")
    return judged.where("rejected").select("host", "shape", "pages", "rejected")


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row for each row of
    ``pages``; ``verdict`` is ``allow`` or ``block``.

    ``rules`` is a short stated list of verdicts and the hosts and paths they
    hold for; the longest that fits decides, and ``rule`` names it.  Otherwise
    the template of the path decides; one without labelled pages is allowed.
    NULL URLs and those without ``://`` have an empty host and path.  Repeated
    rows count each time.  An empty table gives an empty result.
    """
    host, path = host_and_path(f"`{url_col}`")
    known = pages.select(F.col(f"`{id_col}`").alias("page_id"), host.alias("host"), path.alias("path"))
    known = known.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("_r")).select("page_id", "host", "path", "_r.*")
    rejected = rejected_shapes(path_templates(known))
    found = _spread_lookup(known.withColumn("shape", _shape(F.col("path"))), rejected, ["host", "shape"], "rejected", "pages")
    own = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return found.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"))
