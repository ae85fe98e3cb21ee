"""Apply newer exports to a published version, resource by resource.

Each run reads the newest published version and writes the next one: resources
that the export holds are inserted or replaced, all others are kept. Readers
find the new version once it is complete; a run that fails leaves them the old.

Layout under the new version's folder, beside the 34 tables::

    _resources/<main table>/   one row per id as its line gave it, with its lists,
                               its place in the exports and what the run did to it
    _links/                    every linked id, and whether its parent exists
    _rejects/                  lines set aside, with file, line, error and text

Links are kept there as the lines give them, so a link that had no parent yet is
restored by the run that brings the parent.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integrity
from tessera.plans.refresh import current_version, new_version
from tessera.plans.schema import TABLE_BY_NAME, TABLES, Table
from tessera.plans.warehouse import LineReader, Load
from tessera.sources.files import write_text
from tessera.sources.lines import FEED_BY_TABLE

CHANGES = ("inserted", "replaced", "kept")


def merge_resources(earlier: DataFrame | None, newer: DataFrame) -> DataFrame:
    """One row per id of both sides: the newer side's, of several the one from the greatest file, then line.

    Both sides have ``source_file, line_number, row`` and any lists. ``change`` says
    whether the id was ``inserted``, ``replaced`` or ``kept``. A much repeated id is
    reduced to one row per task before the shuffle.
    """
    sides = newer.withColumn("is_new", F.lit(True))
    if earlier is not None:
        sides = sides.unionByName(earlier.select(newer.columns).withColumn("is_new", F.lit(False)))
    merged = sides.groupBy(F.col("row.id").alias("id")).agg(
        F.max(F.struct("is_new", *newer.columns)).alias("last"), F.bool_or(~F.col("is_new")).alias("was_there"))
    change = F.when(~F.col("last.is_new"), "kept").when(F.col("was_there"), "replaced").otherwise("inserted")
    return merged.select(*(f"last.{c}" for c in newer.columns), change.alias("change"))


def _lists(table: Table) -> list[str]:
    return [t.name for t in TABLES if t.parent == table.name]


def apply_export(spark: SparkSession, lines: LineReader, target: str) -> DataFrame:
    """Apply an export to the newest version below ``target``, or make the first one, and publish the result.

    Returns, for every table, its ``rows``, how many of them belong to resources
    that were ``inserted``, ``replaced`` or ``kept``, and ``nulled_links``, the links
    without a parent in the merged tables. Applying an export again changes no row.
    """
    before, version = current_version(spark, target), new_version()
    folder = f"{target}/versions/{version}"
    load = Load(spark, lines, stage_root=f"{folder}/_flat").prepare_all()
    main = [t for t in TABLES if not t.is_child]

    def merge(table: Table) -> None:
        accepted = load.flat(FEED_BY_TABLE[table.name]).filter(F.col("error").isNull() & F.col(table.name).isNotNull())
        newer = accepted.select("source_file", "line_number", F.col(table.name).alias("row"), *_lists(table))
        earlier = spark.read.parquet(f"{target}/versions/{before}/_resources/{table.name}") if before else None
        merge_resources(earlier, newer).write.parquet(f"{folder}/_resources/{table.name}")

    def merged(name: str) -> DataFrame:
        """Rows of a table with their links as the lines give them."""
        table = TABLE_BY_NAME[name]
        resources = spark.read.parquet(f"{folder}/_resources/{table.parent or name}")
        if not table.is_child:
            return resources.select("row.*")
        return resources.select(F.col("row.id").alias(table.column_names[0]), F.inline(name)).select(*table.column_names)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(merge, main))
        integrity.link_index(merged, ("repair",)).write.parquet(f"{folder}/_links")
        orphans = integrity.orphan_report(spark.read.parquet(f"{folder}/_links"))
        counts = {(r.table_name, r.column_name): (r.ids, r.links) for r in orphans.groupBy("table_name", "column_name").agg(
            F.count("*").alias("ids"), F.sum("rows").alias("links")).collect()}

        def settle(table: Table) -> None:
            dangling = {c.name: counts[table.name, c.name][0] for c in table.columns if (table.name, c.name) in counts}
            ids = {c: orphans.filter((F.col("table_name") == table.name) & (F.col("column_name") == c)).select(
                F.col("missing_id").alias("_key")) for c in dangling}
            integrity.nullify_orphans(merged(table.name), ids, missing_counts=dangling, missing_ids=ids).write.parquet(
                f"{folder}/{table.name}")

        list(pool.map(settle, TABLES))
    load.rejects().write.parquet(f"{folder}/_rejects")
    write_text(spark, f"{target}/_published/{version}", version + "\n")

    def report(table: Table) -> DataFrame:
        resources = spark.read.parquet(f"{folder}/_resources/{table.parent or table.name}")
        rows = F.coalesce(F.size(F.coalesce(table.name, F.array())), F.lit(0)) if table.is_child else F.lit(1)
        nulled = sum(links for (name, _), (_, links) in counts.items() if name == table.name)
        sums = [F.coalesce(F.sum(F.when(F.col("change") == c, rows)), F.lit(0)).cast("bigint").alias(c) for c in CHANGES]
        return resources.agg(*sums).select(
            F.lit(table.name).alias("table_name"), sum((F.col(c) for c in CHANGES[1:]), F.col(CHANGES[0])).alias("rows"), *CHANGES,
            F.lit(nulled).cast("bigint").alias("nulled_links"))

    return reduce(DataFrame.unionAll, map(report, TABLES))
