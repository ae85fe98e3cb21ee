"""Link repair and the integrity checks that guard publication.

* :func:`nullify_orphans` sets well-formed links to missing parents to NULL,
  column by column, never dropping a row.
* :func:`link_index` says of every linked id whether its parent exists. From it
  :func:`existing_references` and :func:`orphan_report` list the ids of repairable
  links that exist and those that do not, and :func:`foreign_key_violations` the
  dangling ids of strict links, so each parent's keys are joined once for all.
* :func:`foreign_key_violations`, :func:`duplicate_ids` and
  :func:`column_limit_violations` find what blocks a load from publishing.

Every check is a join or an aggregation over whole tables. Parent key sets are
deduplicated before joining so a repeated parent id never multiplies child
rows; the join strategy (broadcast or sort-merge, with skew splitting) is left
to adaptive execution, which measures the parent side at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.schema import TABLE_BY_NAME, TABLES

TableGetter = Callable[[str], DataFrame]

def parent_keys(parent: DataFrame, column: str = "id") -> DataFrame:
    """Distinct non-NULL key values of a parent table, as column ``_key``."""
    return parent.select(F.col(column).alias("_key")).filter(F.col("_key").isNotNull()).distinct()


# Most dangling ids a repair broadcasts; a larger set is joined by shuffling.
BROADCAST_MISSING_IDS = 1_000_000

# Parts that the rows of one link value are dealt to when dangling ids are joined by shuffling.
LINK_PARTS = 32


def missing_keys(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` absent from ``parent``'s ids.

    Only distinct values are shuffled (a partial aggregation collapses hot
    values on each map task), never the child's rows. They meet the parent's ids
    by a merge join, so that no key set passes through the driver.
    """
    values = child.select(F.col(column).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    return values.join(parent_keys(parent).hint("merge"), "_key", "left_anti")


def missing_by_id(missing: Mapping[str, DataFrame]) -> DataFrame:
    """One row per id that any column misses: ``_missing``, and the ``_columns`` that miss it.

    ``missing`` has the ids (``_key``) of each column. Joins of several columns to
    this one table share a single broadcast.
    """
    ids = reduce(DataFrame.unionAll, [df.select(F.col("_key").alias("_missing"), F.lit(c).alias("_column")) for c, df in missing.items()])
    return ids.groupBy("_missing").agg(F.collect_set("_column").alias("_columns"))


def misses(column: str) -> Column:
    """Whether ``column`` misses its parent, in rows left-joined to :func:`missing_by_id` by its value.

    This is no part of the join's condition, which would filter the ids for each
    column, and so broadcast them for each.
    """
    return F.coalesce(F.array_contains("_columns", column), F.lit(False))


def join_dealt(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` left-joined to ``ids`` (column ``_missing``) by ``column``, with a shuffle.

    The rows of each value, and those without one, are dealt to ``LINK_PARTS`` parts,
    as one id may carry a large share of them.
    """
    parts = F.sequence(F.lit(0), F.lit(LINK_PARTS - 1)).cast("array<bigint>")
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(LINK_PARTS)))
    return dealt.join(ids.select("*", F.explode(parts).alias("_missing_part")).hint("merge"),
                      (F.col(column) == F.col("_missing")) & (F.col("_part") == F.col("_missing_part")), "left")


def nullify_orphans(child: DataFrame, links: Mapping[str, DataFrame],
                    broadcast_limit: int = BROADCAST_MISSING_IDS,
                    missing_counts: Mapping[str, int] | None = None,
                    missing_ids: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Set each link column to NULL where its value is not among the parent's ids.

    ``links`` maps a column to its parent table. Row count and every other
    column are unchanged; each column is checked on its own. The dangling ids
    of a column are found first. Those of a table's columns are broadcast together,
    as long as there are at most ``broadcast_limit`` of them, and the child is
    streamed past them without a shuffle (one key may carry a large share of the
    rows). For a column with too many, the child is joined to them by a shuffle that
    deals the rows of each value, and those without a link, to ``LINK_PARTS`` parts.
    A column without dangling ids is left alone. ``missing_counts`` and
    ``missing_ids`` (column ``_key``) may give a column's dangling ids and
    their number when already known.
    """
    columns = child.columns
    missing = {c: missing_ids[c] if missing_ids and c in missing_ids else missing_keys(child, c, parent) for c, parent in links.items()}
    counts = {c: missing_counts[c] if missing_counts and c in missing_counts else df.limit(broadcast_limit + 1).count() for c, df in missing.items()}
    together, room = {}, broadcast_limit
    for c in sorted(filter(counts.get, counts), key=counts.get):
        if counts[c] <= room:
            together[c], room = missing[c], room - counts[c]
    shared = F.broadcast(missing_by_id(together)) if together else None
    out = child
    for column in filter(counts.get, links):
        if column in together:
            joined, dangling = out.join(shared, F.col(column) == F.col("_missing"), "left"), misses(column)
        else:
            joined = join_dealt(out, column, missing[column].select(F.col("_key").alias("_missing")))
            dangling = F.col("_missing").isNotNull()
        out = joined.select(*[
            F.when(~dangling, F.col(c)).alias(c) if c == column else F.col(c) for c in columns
        ])
    return out.select(*columns)


def _union(frames: list[DataFrame], schema: str, spark) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stacked_links(tables: TableGetter, policies: Collection[str]) -> list[tuple[str, DataFrame]]:
    """Per parent table, one stream ``policy, table_name, column_name, value`` of the
    non-NULL values of every link of ``policies`` that points at it.

    Stacking the links lets each parent's key set be joined once, instead of
    once per link column.
    """
    by_parent: dict[str, list[DataFrame]] = {}
    for t in TABLES:
        for c in t.columns:
            if c.references and c.policy in policies:
                by_parent.setdefault(c.references, []).append(
                    tables(t.name).select(F.lit(c.policy).alias("policy"), F.lit(t.name).alias("table_name"),
                                          F.lit(c.name).alias("column_name"), F.col(c.name).alias("value"))
                    .filter(F.col("value").isNotNull()))
    return [(parent, reduce(DataFrame.unionAll, frames)) for parent, frames in by_parent.items()]


def link_index(tables: TableGetter, policies: Collection[str] = ("repair", "strict")) -> DataFrame:
    """``policy, table_name, column_name, value, rows, found`` for every distinct linked id.

    ``rows`` counts the rows with that link, and ``found`` says whether the parent
    table has the id. Rows are counted before the join, so a hot id is one row in it.
    """
    frames = []
    for parent, stacked in stacked_links(tables, policies):
        counts = stacked.groupBy("policy", "table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        keys = parent_keys(tables(parent)).hint("merge")
        frames.append(counts.join(keys, counts["value"] == keys["_key"], "left").select(
            *counts.columns, F.col("_key").isNotNull().alias("found")))
    return reduce(DataFrame.unionAll, frames)


def existing_references(index: DataFrame) -> DataFrame:
    """``table_name, column_name, id`` of every repairable link to an existing parent."""
    return index.filter("policy = 'repair' AND found").select("table_name", "column_name", F.col("value").alias("id"))


def _dangling(index: DataFrame, policy: str) -> DataFrame:
    return index.filter((F.col("policy") == policy) & ~F.col("found")).select(
        "table_name", "column_name", F.col("value").alias("missing_id"), "rows")


def orphan_report(index: DataFrame) -> DataFrame:
    """Links that repair sets to NULL: per table, column and missing id, the rows."""
    return _dangling(index, "repair")


def foreign_key_violations(index: DataFrame) -> DataFrame:
    """Dangling non-NULL values of the strict links, with the rows carrying each."""
    return _dangling(index, "strict")


def duplicate_ids(tables: TableGetter, spark) -> DataFrame:
    """Ids that occur more than once in a main table."""
    frames = [
        tables(t.name).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(t.name).alias("table_name"), "id", "rows")
        for t in TABLES if not t.is_child
    ]
    return _union(frames, "table_name string, id string, rows bigint", spark)


def column_limit_violations(tables: TableGetter, spark) -> DataFrame:
    """Values longer than the declared width and NULLs in required columns.

    One aggregation pass per table computes every rule's count; the counts are
    then unpivoted and the zero ones dropped.
    """
    frames = []
    for t in TABLES:
        checks = []
        for c in t.columns:
            if c.width:
                checks.append((c.name, "too_long", F.count_if(F.length(F.col(c.name)) > c.width)))
            if c.required:
                checks.append((c.name, "null_required", F.count_if(F.col(c.name).isNull())))
        counts = tables(t.name).agg(*[expr.alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_{i}").alias("rows"))
            for i, (name, rule, _) in enumerate(checks)
        ])).alias("_c")).select("_c.*")
        frames.append(
            stacked.filter(F.col("rows") > 0)
            .select(F.lit(t.name).alias("table_name"), "column_name", "rule", "rows")
        )
    return _union(frames, "table_name string, column_name string, rule string, rows bigint", spark)


def repair_links(table: str, tables: TableGetter) -> dict[str, DataFrame]:
    """Repairable link columns of ``table`` mapped to their parent tables."""
    return {
        c.name: tables(c.references)
        for c in TABLE_BY_NAME[table].columns
        if c.policy == "repair"
    }
