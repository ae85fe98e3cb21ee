"""Validate and flatten export lines into table rows, rejects and child rows.

:func:`flatten_feeds` turns raw lines of one or more feeds into one row per
non-blank line: the line's location, its feed, the first error (NULL when the
line is accepted), one struct column per target table holding the flattened
row, and one array column per child table holding the child items.

Each line is parsed once, in a projection of its own that the optimizer neither
merges with later ones nor repeats in filters.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import sql
from tessera.functions.nested import pair
from tessera.operators.feeds import MAPPINGS, Child, envelope
from tessera.plans.schema import TABLE_BY_NAME
from tessera.sources.lines import FEED_BY_NAME, Feed, feed_of, parse_json, strip_lines

# Child table -> (parent feed, link column naming the parent row).
CHILD_LINKS: dict[str, tuple[str, str]] = {
    "encounter_location": ("Encounter", "encounter_id"),
    "encounter_icu_location": ("EncounterICU", "encounter_icu_id"),
    "medication_mix_ingredient": ("MedicationMix", "medication_mix_id"),
    "observation_micro_org_has_member": ("ObservationMicroOrg", "observation_micro_org_id"),
    "observation_vital_signs_ed_component": ("ObservationVitalSignsED", "observation_vital_signs_ed_id"),
}


# Tasks for each core once an input has a split for each; they even out lines that take longer.
TASKS_PER_CORE = 4


def spread(lines: DataFrame) -> DataFrame:
    """Deal lines evenly over the cluster's cores.

    Validation costs far more per line than reading and shuffling it. The number of
    splits says little about where the lines are: a gzip file cannot be split, and of
    the splits of a Parquet file only those that hold the middle of a row group have
    any rows. Reading the partition count plans the scan without running a job.
    """
    if lines.isStreaming:
        return lines
    cores, splits = lines.sparkSession.sparkContext.defaultParallelism, lines.rdd.getNumPartitions()
    tasks = cores if splits < cores else max(splits, TASKS_PER_CORE * cores)
    return lines.repartition(tasks, "source_file", "line_number")


def flatten_feeds(lines: DataFrame, feeds: Sequence[Feed], occurring: Collection[str] | None = None) -> DataFrame:
    """Flatten raw lines of ``feeds`` (other files are ignored).

    ``occurring``, when known, names the feeds that have lines. The validation of
    the others is left out, which otherwise takes most of the time of a small load;
    their columns stay and are NULL.

    Columns: ``source_file, line_number, feed, content`` (of rejected lines), ``error`` then, per feed,
    a struct column named after its table (NULL unless the line is an accepted
    record of that feed) and an array column per child table.

    Three projections that stay apart: the first parses the line, the second
    evaluates every column's value and error once, and the last only picks
    fields, so the first error and the row are assembled without recomputing
    any extraction.
    """
    names = [f.name for f in feeds]
    lines = spread(lines)
    # The optimizer repeats no expression that depends on the partition, and moves no filter below it.
    once = F.spark_partition_id() >= 0
    stripped = strip_lines(lines).withColumn("feed", feed_of(F.col("source_file")))
    stripped = stripped.filter(F.col("feed").isin(names))
    value, parse_error = parse_json(F.col("content"))
    parsed = stripped.select("source_file", "line_number", "feed", "content",
                             F.when(once, value).alias("_resource"), parse_error.alias("_parse_error"))
    feed_col = F.col("feed")

    extracted = [F.col(c) for c in ("source_file", "line_number", "feed", "content", "_parse_error")]
    layouts = []
    present = [f for f in feeds if occurring is None or f.name in occurring]
    for j, feed in enumerate(present):
        mapping, parts = _extraction(feed)
        extracted.append(F.when(once & (feed_col == F.lit(feed.name)), parts).alias(f"_f{j}"))
        layouts.append((feed, mapping))
    staged = parsed.select(*extracted)

    error_cases = None if present else F.lit(None).cast("string")
    outputs: list[F.Column] = []
    for j, (feed, mapping) in enumerate(layouts):
        s = F.col(f"_f{j}")
        child_errors = []
        for c in mapping.children:
            first_bad = F.get(F.filter(s[c.table]["v"], lambda i: i["_error"].isNotNull()), 0)["_error"]
            child_errors += [s[c.table]["e"], first_bad]
        error = F.coalesce(
            F.col("_parse_error"), s["id"]["e"],
            *[s[name]["e"] for name, _ in mapping.columns],
            *child_errors,
        )
        this = feed_col == F.lit(feed.name)
        error_cases = F.when(this, error) if error_cases is None else error_cases.when(this, error)
        accepted = this & error.isNull()
        declared = TABLE_BY_NAME[feed.table].column_names
        available = {"id", *[name for name, _ in mapping.columns]}
        missing = set(declared) - available
        if missing:
            raise ValueError(f"mapping for {feed.table} lacks columns {sorted(missing)}")
        row = F.struct(*[s[n]["v"].alias(n) for n in declared])
        outputs.append(F.when(accepted, row).alias(feed.table))
        for c in mapping.children:
            outputs.append(F.when(accepted, _child_items(s[c.table]["v"], c)).alias(c.table))

    for feed in feeds:
        if feed not in present:
            outputs.append(_no_value(feed.table, TABLE_BY_NAME[feed.table].column_names, "struct<{}>"))
            outputs += [_no_value(c, _child_fields(c), "array<struct<{}>>") for c, (parent, _) in CHILD_LINKS.items() if parent == feed.name]

    # Only rejected lines need their text.
    content = F.when(error_cases.isNotNull(), F.col("content")).alias("content")
    return staged.select("source_file", "line_number", "feed", content, error_cases.alias("error"), *outputs)


def _no_value(name: str, fields: Sequence[str], kind: str) -> F.Column:
    return F.lit(None).cast(kind.format(",".join(f"{f}:string" for f in fields))).alias(name)


# Extraction expressions per feed, built once per Spark context: building them
# issues many JVM calls, and they only depend on the feed.
_EXTRACTIONS: dict[tuple[int, str], tuple] = {}


def _extraction(feed: Feed):
    key = (id(SparkContext._active_spark_context), feed.name)
    if key not in _EXTRACTIONS:
        r = sql.col("_resource")
        mapping = MAPPINGS[feed.name](r)
        idx, env_error = envelope(r, feed.resource_type)
        parts = [pair(idx.value, env_error).alias("id")]
        parts += [e.pair.alias(name) for name, e in mapping.columns]
        parts += [sql.struct(c.items.alias("v"), c.error.alias("e")).alias(c.table) for c in mapping.children]
        _EXTRACTIONS[key] = (mapping, sql.column(sql.struct(*parts)))
    return _EXTRACTIONS[key]


def _child_items(items: F.Column, child: Child) -> F.Column:
    if child.keep_any:
        items = F.filter(items, lambda s: F.coalesce(*[s[n] for n in child.keep_any]).isNotNull())
    fields = _child_fields(child.table)
    return F.transform(items, lambda s: F.struct(*[s[f].cast("string").alias(f) for f in fields]))


def _child_fields(table: str) -> list[str]:
    """Child table columns other than the link to the parent."""
    return list(TABLE_BY_NAME[table].column_names[1:])


def accepted_rows(flat: DataFrame, table: str) -> DataFrame:
    """Accepted rows of a main table, in declared column order."""
    feed = _feed_for_table(table)
    return (
        flat.filter((F.col("feed") == feed.name) & F.col("error").isNull())
        .select(f"{table}.*")
    )


def child_rows(flat: DataFrame, table: str) -> DataFrame:
    """Rows of a child table: one per kept item of each accepted parent."""
    parent_feed, link = CHILD_LINKS[table]
    parent_table = FEED_BY_NAME[parent_feed].table
    exploded = (
        flat.filter((F.col("feed") == parent_feed) & F.col("error").isNull())
        .select(F.col(f"{parent_table}.id").alias(link), F.explode(F.col(table)).alias("_item"))
    )
    return exploded.select(link, *[F.col("_item")[c].alias(c) for c in _child_fields(table)])


def rejected_lines(flat: DataFrame) -> DataFrame:
    """Lines set aside: feed, file, line, first error and the stripped text."""
    return (
        flat.filter(F.col("error").isNotNull())
        .select("feed", "source_file", "line_number", "error", "content")
    )


def _feed_for_table(table: str) -> Feed:
    for feed in FEED_BY_NAME.values():
        if feed.table == table:
            return feed
    raise KeyError(table)
