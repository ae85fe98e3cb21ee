"""A refresh that leaves out what would block it, and accounts for every row left out.

Main tables go first to last, parents before children. Of the rows that share an
id, the one from the last file and line stays; the others are superseded. A row
that breaks a declared width, a required column or a strict link to a row that
did not stay is withheld. The lists of a main row go with it, and their items are
judged like rows. Repairable links to rows that did not stay become NULL.

Layout under the new version's folder, beside the tables::

    _judged/<table>/     rows that were not superseded, with ``reason`` (NULL: published)
    _withheld/           table, id and reason of every row withheld
    _rejects/            lines set aside, with file, line, error and text
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.flatten import CHILD_LINKS
from tessera.plans.refresh import new_version, publish_if_sound
from tessera.plans.schema import TABLE_BY_NAME, TABLES, Table
from tessera.plans.warehouse import LineReader, Load
from tessera.sources.lines import FEED_BY_TABLE


def latest_rows(flat: DataFrame, table: str, children: list[str]) -> DataFrame:
    """Of the accepted rows with the same id, the one from the greatest file, then line, with its lists.

    Each task first reduces an id to one row, so a much repeated id is no burden.
    """
    last = F.max(F.struct("source_file", "line_number", F.col(table).alias("row"), *children)).alias("last")
    kept = flat.filter(F.col("error").isNull() & F.col(table).isNotNull()).groupBy(F.col(f"{table}.id").alias("_id")).agg(last)
    return kept.select("last.row.*", *(f"last.{c}" for c in children))


def judge(rows: DataFrame, table: Table, held: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason``, the first rule that a row breaks, and clear its repairable links to rows that ``held`` lacks.

    ``held`` gives the distinct ids of each parent table. They grow with the input
    and meet the rows by merge joins, not through the driver.
    """
    others = [c for c in rows.columns if c not in table.column_names]
    broken, values = [], []
    for c in table.columns:
        value = F.col(c.name)
        if c.width:
            broken.append(F.when(F.length(value) > c.width, f"{c.name}: too_long"))
        if c.required:
            broken.append(F.when(value.isNull(), f"{c.name}: null_required"))
        if c.references:
            ids = held[c.references].select(F.col("id").alias(f"_{c.name}"))
            rows = rows.join(ids.hint("merge"), value == F.col(f"_{c.name}"), "left")
            lost = value.isNotNull() & F.col(f"_{c.name}").isNull()
            if c.policy == "strict":
                broken.append(F.when(lost, f"{c.name}: missing_parent"))
            else:
                value = F.when(~lost, value)
        values.append(value.alias(c.name))
    return rows.select(*values, *others, F.coalesce(*broken).alias("reason"))


def _levels() -> list[list[Table]]:
    """Tables in groups, each of which needs only the groups before it."""
    depth: dict[str, int] = {}
    for t in TABLES:  # declared with parents first
        depth[t.name] = 1 + max((depth[c.references] for c in t.columns if c.references), default=-1)
    return [[t for t in TABLES if depth[t.name] == level] for level in range(max(depth.values()) + 1)]


def mended_refresh(spark: SparkSession, lines: LineReader, target: str) -> DataFrame:
    """Publish a new version below ``target`` without the rows that would block it.

    Returns, for every table, the ``rows`` published and the rows ``superseded``
    and ``withheld``, which add up to the rows that the accepted lines give.
    """
    version = new_version()
    folder = f"{target}/versions/{version}"
    load = Load(spark, lines, stage_root=f"{folder}/_flat").prepare_all()
    held: dict[str, DataFrame] = {}

    def settle(table: Table) -> None:
        if table.is_child:
            link = table.column_names[0]
            parents = spark.read.parquet(f"{folder}/_judged/{table.parent}").filter("reason is null")
            rows = parents.select(F.col("id").alias(link), F.inline(table.name)).select(*table.column_names)
        else:
            children = [c for c in CHILD_LINKS if TABLE_BY_NAME[c].parent == table.name]
            rows = latest_rows(load.flat(FEED_BY_TABLE[table.name]), table.name, children)
        judge(rows, table, held).write.parquet(f"{folder}/_judged/{table.name}")
        judged = spark.read.parquet(f"{folder}/_judged/{table.name}")
        judged.filter("reason is null").select(*table.column_names).write.parquet(f"{folder}/{table.name}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        for level in _levels():
            list(pool.map(settle, level))
            held |= {t.name: spark.read.parquet(f"{folder}/{t.name}").select("id") for t in level if not t.is_child}

    def withheld(table: Table) -> DataFrame:
        judged = spark.read.parquet(f"{folder}/_judged/{table.name}").filter("reason is not null")
        return judged.select(F.lit(table.name).alias("table_name"), F.col(table.column_names[0]).alias("id"), "reason")

    reduce(DataFrame.unionAll, map(withheld, TABLES)).write.parquet(f"{folder}/_withheld")
    load.rejects().write.parquet(f"{folder}/_rejects")
    if not publish_if_sound(spark, target, version):
        raise RuntimeError(f"version {version} still breaks an integrity rule and was not published")

    def count(table: Table) -> tuple[str, int, int]:
        """Rows published, and rows that were not superseded."""
        rows = spark.read.parquet(f"{folder}/{table.name}").count()
        if table.is_child:
            remaining = spark.read.parquet(f"{folder}/_judged/{table.parent}").agg(F.sum(F.size(F.coalesce(table.name, F.array())))).first()[0]
        else:
            remaining = spark.read.parquet(f"{folder}/_judged/{table.name}").count()
        return table.name, rows, remaining or 0

    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = spark.createDataFrame(list(pool.map(count, TABLES)), "table_name string, published bigint, remaining bigint")
    return load.table_row_counts().join(counts, "table_name").select(
        "table_name", F.col("published").alias("rows"), (F.col("rows") - F.col("remaining")).alias("superseded"),
        (F.col("remaining") - F.col("published")).alias("withheld"))
