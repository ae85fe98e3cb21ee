"""Keeps the 34 tables current while export lines stream in, with links that wait for their parents.

A batch adds the rows of its accepted lines. Repairable links to ids that no
batch has brought yet wait: readers find NULL there, and the row stays among the
open ones, with the id. Each later batch that brings ids of a parent looks at the
open rows of its children again, so the work per batch follows its own lines and
the open rows, not all that was loaded.

Layout under the output folder::

    tables/<table>/batch=<n>/open=false/   rows with nothing left to wait for, kept for good
    tables/<table>/batch=<n>/open=true/    all open rows as of batch n; only the last such batch counts
    ids/<table>/batch=<n>/                 ids of the parents that batch n brought
    state/<n>                              written last: for each table, the batch with its open rows

A batch that is run again after a failure replaces its own folders, and what has
no state yet is not read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.flatten import CHILD_LINKS
from tessera.operators.integrity import join_dealt, misses, missing_by_id, missing_keys
from tessera.plans.schema import TABLE_BY_NAME, TABLES, Table
from tessera.sources.files import file_system, read_text, write_text
from tessera.sources.lines import FEED_BY_NAME

WAITING = "_waiting"


def _repairable(table: Table) -> dict[str, str]:
    """Link columns that may point nowhere, with their parents."""
    return {c.name: c.references for c in table.columns if c.policy == "repair"}


PARENTS = {p for t in TABLES for p in _repairable(t).values()}


def last_state(spark: SparkSession, output: str, before: int | None = None) -> tuple[int, dict[str, int]]:
    """The last finished batch (below ``before``), and for each table the batch that holds its open rows; -1 if there is none."""
    fs, path = file_system(spark, f"{output}/state")
    done = [int(s.getPath().getName()) for s in fs.listStatus(path)] if fs.exists(path) else []
    last = max((n for n in done if before is None or n < before), default=-1)
    return last, json.loads(read_text(spark, f"{output}/state/{last}")) if last >= 0 else {}


def _stored(spark: SparkSession, output: str, table: Table, last: int, open_batch: int) -> DataFrame:
    """All current rows as stored, with their waiting ids and the columns that wait."""
    columns = ", ".join(f"{c} string" for c in table.column_names) + f", {WAITING} array<string>"
    fs, path = file_system(spark, f"{output}/tables/{table.name}")
    if not fs.exists(path):
        return spark.createDataFrame([], columns + ", open boolean")
    rows = spark.read.schema(f"{columns}, batch long, open boolean").parquet(f"{output}/tables/{table.name}")
    return rows.filter((F.col("batch") <= last) & (~F.col("open") | (F.col("batch") == open_batch))).drop("batch")


def current_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """A table as of the last finished batch; links that wait for their parent are NULL."""
    table, (last, opened) = TABLE_BY_NAME[name], last_state(spark, output)
    links = _repairable(table)
    return _stored(spark, output, table, last, opened.get(name, -1)).select(
        *(F.when(~F.array_contains(WAITING, c), F.col(c)).alias(c) if c in links else c for c in table.column_names))


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per table: its ``rows``, and the ``waiting_links`` in them."""
    last, opened = last_state(spark, output)
    return reduce(DataFrame.unionAll, (
        _stored(spark, output, t, last, opened.get(t.name, -1)).agg(
            F.lit(t.name).alias("table_name"), F.count("*").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("open"), F.size(WAITING))), F.lit(0)).cast("bigint").alias("waiting_links")) for t in TABLES))


def _with_waiting(rows: DataFrame, links: dict[str, str], ids: Callable[[str], DataFrame]) -> DataFrame:
    """Add the names of the link columns whose id is not known.

    Only distinct ids are compared with the parents'. The rows then meet the ids
    that wait by a shuffle, so that none of these pass through the driver, however
    many there are; the links of a table share them.
    """
    if not links:
        return rows.withColumn(WAITING, F.array().cast("array<string>"))
    columns, flags = rows.columns, [f"_waits{i}" for i in range(len(links))]
    missing = missing_by_id({c: missing_keys(rows, c, ids(parent)) for c, parent in links.items()})
    for i, column in enumerate(links):
        rows = join_dealt(rows, column, missing).select(
            *columns, *flags[:i], F.when(misses(column), column).alias(flags[i]))
    return rows.select(*columns, F.array_compact(F.array(*flags)).alias(WAITING))


def add_batch(spark: SparkSession, output: str, batch: int, feeds: Iterable[str], staged: Callable[[str], DataFrame]) -> None:
    """Add the rows of one batch, and settle the links whose parents it brings.

    ``feeds`` names the feeds that occur in it; ``staged`` gives a table's accepted rows.
    """
    last, opened = last_state(spark, output, before=batch)
    new = {FEED_BY_NAME[f].table for f in feeds}
    new |= {t for t, (feed, _) in CHILD_LINKS.items() if feed in set(feeds)}
    brought = new & PARENTS
    for t in sorted(brought):
        staged(t).select("id").distinct().write.mode("overwrite").parquet(f"{output}/ids/{t}/batch={batch}")

    def ids(parent: str) -> DataFrame:
        fs, path = file_system(spark, f"{output}/ids/{parent}")
        if not fs.exists(path):
            return spark.createDataFrame([], "id string")
        return spark.read.schema("id string, batch long").parquet(f"{output}/ids/{parent}").filter(F.col("batch") <= batch).select("id")

    def settle(table: Table) -> None:
        links, parts = _repairable(table), []
        if table.name in new:
            parts.append(staged(table.name).select(*table.column_names))
        if table.name in opened:
            parts.append(_stored(spark, output, table, last, opened[table.name]).filter("open").select(*table.column_names))
        rows = _with_waiting(reduce(DataFrame.unionAll, parts), links, ids)
        rows.withColumn("open", F.size(WAITING) > 0).write.mode("overwrite").partitionBy("open").parquet(f"{output}/tables/{table.name}/batch={batch}")

    touched = [t for t in TABLES if t.name in new or (t.name in opened and brought & set(_repairable(t).values()))]
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(settle, touched))
    state = opened | {t.name: batch for t in touched if _repairable(t)}
    write_text(spark, f"{output}/state/{batch}", json.dumps(state))
