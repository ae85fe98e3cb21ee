"""One load of the analysis warehouse: the 34 tables, rejects and run counts.

:class:`Load` builds every table lazily from export lines:

* ``flat(feed)``: validated and flattened lines of one feed (one parse each);
* ``staged(table)``: accepted rows, before link repair;
* ``table(table)``: the published form, with repairable links to missing
  parents set to NULL;
* ``rejects()``, ``feed_summary()``, ``table_row_counts()``,
  ``first_invalid_lines()``: what a run reports.

Lines are read from the line table that holds the feed, filtered by file name,
so a query that needs two feeds scans only what it needs. Whole-run reports
flatten each line table once, for all of its feeds together.
"""

from __future__ import annotations

from collections.abc import Callable
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import integrity
from tessera.operators.flatten import CHILD_LINKS, accepted_rows, child_rows, flatten_feeds, rejected_lines
from tessera.plans.schema import TABLE_BY_NAME, TABLE_NAMES
from tessera.session import scratch_folder
from tessera.sources.lines import (FEED_BY_NAME, FEED_BY_TABLE, FEEDS, LINE_TABLES, Feed, feed_of, file_states, is_feed_file,
                                   read_line_tables, scan_ndjson_gz)

LINE_SCHEMA_TEXT = "source_file string, line_number bigint, content string"
LineReader = Callable[[str], DataFrame]

_FOLDER_LOADS: dict[tuple[str, str], tuple[tuple, "Load"]] = {}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def line_reader(spark: SparkSession, lines: DataFrame) -> LineReader:
    """Write lines of any feeds once, apart by line table, and read them from there."""
    root = scratch_folder(spark, "lines")
    feed_table = F.create_map(*(F.lit(x) for f in FEEDS for x in (f.name, f.line_table)))
    table = F.coalesce(feed_table[feed_of(F.col("source_file"))], F.lit("other"))
    lines.withColumn("line_table", table).repartition(F.xxhash64("source_file", "line_number")).write.partitionBy("line_table").parquet(root)
    read = spark.read.schema(f"{LINE_SCHEMA_TEXT}, line_table string").parquet(root)
    return lambda t: read.filter(F.col("line_table") == t).drop("line_table")


class Load:
    """The tables of one full load over a set of export lines.

    ``lines`` returns the raw lines ``(source_file, line_number, content)`` of a
    line table by name. ``flat_source``, when given, returns already flattened
    lines of a feed (for example a staged copy) instead of flattening anew.
    """

    def __init__(self, spark: SparkSession, lines: LineReader,
                 flat_source: Callable[[Feed], DataFrame] | None = None,
                 stage_root: str | None = None):
        self.spark = spark
        self._lines = lines
        self._flat_source = flat_source
        self._stage_root = stage_root
        self._flat: dict[str, DataFrame] = {}
        self._flat_tables: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}
        self._links: DataFrame | None = None
        self._dangling: tuple[DataFrame, dict[tuple[str, str], int]] | None = None
        self._staged: dict[str, tuple[str, T.StructType]] = {}  # folder and schema by feed
        self._table_locks: dict[str, threading.Lock] = {}
        self._lock = threading.Lock()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Load":
        """A load over the Parquet line tables ``<folder>/<line table>.parquet``.

        Loads over the same folder in one session share their flattened lines
        for as long as no file of the folder changes.
        """
        key, states = (spark.sparkContext.applicationId, folder), file_states(spark, folder)
        if key not in _FOLDER_LOADS or _FOLDER_LOADS[key][0] != states:
            try:
                stage_root = scratch_folder(spark, "flat")
            except RuntimeError:
                stage_root = None
            load = cls(spark, lambda t: read_line_tables(spark, folder, (t,)), stage_root=stage_root)
            _FOLDER_LOADS[key] = (states, load)
        return _FOLDER_LOADS[key][1]

    @classmethod
    def from_exports(cls, spark: SparkSession, path: str) -> "Load":
        """A load over gzip export files: one file, a folder or a pattern.

        Lines are read once, numbered, and spread over the cluster by line
        table, as a gzip file itself cannot be split.
        """
        return cls.from_lines(spark, scan_ndjson_gz(spark, path))

    @classmethod
    def from_lines(cls, spark: SparkSession, lines: DataFrame) -> "Load":
        """A load over ``(source_file, line_number, content)`` of any feeds, in one DataFrame."""
        return cls(spark, line_reader(spark, lines), stage_root=scratch_folder(spark, "flat"))

    # -- flattening ---------------------------------------------------------

    def flat(self, feed: Feed | str) -> DataFrame:
        """Flattened lines of one feed."""
        feed = FEED_BY_NAME[feed] if isinstance(feed, str) else feed
        if feed.name not in self._flat:
            self._flat[feed.name] = self._build_flat(feed)
        return self._flat[feed.name]

    def prepare(self, feeds: list[Feed]) -> None:
        """Flatten (and stage) several feeds at once.

        With staging, each line table holding one of the feeds is flattened
        in one pass for those asked for, so every line is read once. The line
        tables are independent jobs; building and analysing their plans is
        driver work, so they run from a thread pool, which overlaps the
        driver's share and lets the executors work on several together.
        """
        todo = list({f.name: f for f in feeds if f.name not in self._flat}.values())
        if todo and self._stage_root is not None and self._flat_source is None:
            groups = [[f for f in todo if f.line_table == t] for t in sorted({f.line_table for f in todo})]
            workers = max(1, min(len(groups), self.spark.sparkContext.defaultParallelism, 8))
            with ThreadPoolExecutor(max_workers=workers) as pool:
                list(pool.map(self._stage, groups))
        for f in todo:
            self.flat(f)

    def prepare_tables(self, tables: list[str]) -> None:
        """Prepare the feeds a set of tables and their repairs read."""
        needed = set()
        for t in tables:
            needed.add(CHILD_LINKS[t][0] if t in CHILD_LINKS else FEED_BY_TABLE[t].name)
            for c in TABLE_BY_NAME[t].columns:
                if c.policy == "repair":
                    parent = c.references
                    needed.add(CHILD_LINKS[parent][0] if parent in CHILD_LINKS else FEED_BY_TABLE[parent].name)
        self.prepare([FEED_BY_NAME[n] for n in sorted(needed)])

    def _build_flat(self, feed: Feed) -> DataFrame:
        if self._flat_source is not None:
            return self._flat_source(feed)
        if self._stage_root is not None:
            self._stage([feed])
            path, schema = self._staged[feed.name]
            return self.spark.read.schema(schema).parquet(path).filter(F.col("feed") == feed.name)
        lines = self._lines(feed.line_table)
        lines = lines.filter(is_feed_file(F.col("source_file"), feed))
        return flatten_feeds(lines, [feed])

    def _stage(self, feeds: list[Feed]) -> None:
        """Flatten feeds of one line table in one pass and write them once,
        partitioned by feed; reading back cuts the lineage, so every job over
        them plans a Parquet scan with partition pruning instead of the whole
        validation expression. Feeds that are staged already are left alone."""
        line_table = feeds[0].line_table
        with self._lock:
            lock = self._table_locks.setdefault(line_table, threading.Lock())
        with lock:
            feeds = [f for f in feeds if f.name not in self._staged]
            if feeds:
                lines = self._lines(line_table)
                # At most one name per feed; reads only the column of file names.
                names = {r[0] for r in lines.select(feed_of(F.col("source_file"))).distinct().collect()}
                flat = flatten_feeds(lines, feeds, names)
                path = f"{self._stage_root}/{line_table}-{feeds[0].name}"
                flat.write.mode("overwrite").partitionBy("feed").parquet(path)
                # The schema is kept so that a feed without lines reads back empty.
                self._staged |= {f.name: (path, flat.schema) for f in feeds}

    def flat_table(self, line_table: str) -> DataFrame:
        """Every line of a line table's feeds: ``source_file, line_number, feed,
        content, error``, a flag per main table (the line became its row) and the
        item count per child list.

        Without staging, one pass flattens all the table's feeds together;
        with staged feeds it is the union of their staged lines.
        """
        if line_table not in self._flat_tables:
            feeds = [f for f in FEEDS if f.line_table == line_table]
            if self._stage_root is not None:
                self.prepare(list(FEEDS))
            if self._stage_root is None and self._flat_source is None:
                self._flat_tables[line_table] = _common_form(flatten_feeds(self._lines(line_table), feeds), feeds)
            else:
                self._flat_tables[line_table] = _union_all([_common_form(self.flat(f), feeds, f) for f in feeds])
        return self._flat_tables[line_table]

    # -- tables -------------------------------------------------------------

    def staged(self, table: str) -> DataFrame:
        """Accepted rows of a table before link repair."""
        if table in CHILD_LINKS:
            return child_rows(self.flat(CHILD_LINKS[table][0]), table)
        return accepted_rows(self.flat(FEED_BY_TABLE[table]), table)

    def table(self, table: str) -> DataFrame:
        """A table as published: repairable links to unknown parents are NULL."""
        if table not in self._tables:
            self.prepare_tables([table])
            links = integrity.repair_links(table, self.staged)
            staged = self.staged(table)
            if links:
                dangling = self._dangling_ids()
                if dangling is None:
                    staged = integrity.nullify_orphans(staged, links)
                else:
                    ids, counts = dangling
                    staged = integrity.nullify_orphans(
                        staged, links,
                        missing_counts={c: counts.get((table, c), 0) for c in links},
                        missing_ids={c: ids.filter((F.col("table_name") == table) & (F.col("column_name") == c))
                                     .select(F.col("missing_id").alias("_key")) for c in links},
                    )
            self._tables[table] = staged
        return self._tables[table]

    def link_index(self) -> DataFrame:
        """Every linked id before repair, and whether its parent exists (see
        :func:`tessera.operators.integrity.link_index`).

        With a staging folder it is found once per load and stored there;
        repair and all link reports read it.
        """
        self.prepare_all()
        if self._links is None:
            links = integrity.link_index(self.staged)
            if self._stage_root is not None:
                path = f"{self._stage_root}/_links"
                links.write.mode("overwrite").partitionBy("policy", "found").parquet(path)
                links = self.spark.read.schema(links.schema).parquet(path)
            self._links = links
        return self._links

    def _dangling_ids(self):
        """Dangling ids of every repairable link and their counts, found once.

        Only available once every feed is prepared (before that a table's
        repair finds its own). Each table's repair reads its slice of the
        stored links instead of recomputing it.
        """
        if self._dangling is None and len(self._flat) >= len(FEEDS):
            ids = integrity.orphan_report(self.link_index())
            counts = {(r.table_name, r.column_name): r.n for r in
                      ids.groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
            self._dangling = (ids, counts)
        return self._dangling

    def prepare_all(self) -> "Load":
        """Prepare every feed (for jobs that read all tables)."""
        self.prepare(list(FEEDS))
        return self

    # -- run reports --------------------------------------------------------

    def rejects(self) -> DataFrame:
        """Every line set aside, with feed, location, first error and text."""
        return _union_all([rejected_lines(self.flat_table(t)) for t in LINE_TABLES])

    def feed_summary(self) -> DataFrame:
        """Per feed: non-blank lines read, records inserted, records skipped."""
        counts = _union_all([
            self.flat_table(t).groupBy("feed").agg(
                F.count(F.lit(1)).alias("records_read"),
                F.count_if(F.col("error").isNull()).alias("records_inserted"),
                F.count_if(F.col("error").isNotNull()).alias("skipped_records"),
            )
            for t in LINE_TABLES
        ])
        return self._all_feeds().join(counts, "feed", "left").select(
            "feed",
            *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
              for c in ("records_read", "records_inserted", "skipped_records")],
        )

    def table_row_counts(self) -> DataFrame:
        """Rows per output table; repair never changes counts, so none is joined."""
        frames = []
        for t in LINE_TABLES:
            flat = self.flat_table(t)
            accepted = flat.filter(F.col("error").isNull())
            tables = [f.table for f in FEEDS if f.line_table == t]
            children = [c for c, (p, _) in CHILD_LINKS.items() if FEED_BY_NAME[p].line_table == t]
            aggs = [F.count_if(F.col(n)).alias(n) for n in tables]
            aggs += [F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in children]
            counted = accepted.agg(*aggs)
            frames.append(counted.select(F.explode(F.array(*[
                F.struct(F.lit(n).alias("table_name"), F.col(n).cast("bigint").alias("rows"))
                for n in tables + children
            ]))).select("col.*"))
        counts = _union_all(frames)
        names = self.spark.createDataFrame([(n,) for n in TABLE_NAMES], "table_name string")
        return names.join(counts, "table_name", "left").select(
            "table_name", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"))

    def first_invalid_lines(self) -> DataFrame:
        """Per feed with rejects, its first rejected line by file, then line number."""
        rejects = self.rejects()
        first = rejects.groupBy("feed").agg(
            F.min_by(F.struct("source_file", "line_number", "error"),
                     F.struct("source_file", "line_number")).alias("_first"))
        return first.select("feed", "_first.source_file", "_first.line_number", "_first.error")

    def _all_feeds(self) -> DataFrame:
        return self.spark.createDataFrame([(f.name,) for f in FEEDS], "feed string")

    # -- integrity ----------------------------------------------------------

    def existing_references(self) -> DataFrame:
        return integrity.existing_references(self.link_index())

    def orphan_report(self) -> DataFrame:
        return integrity.orphan_report(self.link_index())

    def foreign_key_violations(self) -> DataFrame:
        """Strict links are never repaired and repair never changes an id, so
        the check reads the tables before repair."""
        return integrity.foreign_key_violations(self.link_index())

    def duplicate_ids(self) -> DataFrame:
        self.prepare(list(FEEDS))
        return integrity.duplicate_ids(self.staged, self.spark)

    def column_limit_violations(self) -> DataFrame:
        """Repair only sets nullable links of at most 64 characters to NULL, so
        widths and required columns are checked on the tables before repair."""
        self.prepare(list(FEEDS))
        return integrity.column_limit_violations(self.staged, self.spark)


def _common_form(flat: DataFrame, feeds: list[Feed], only: Feed | None = None) -> DataFrame:
    """Reduce flattened lines to the columns all feeds of a line table share.

    ``only`` marks a frame that holds a single feed's lines (its own row and
    child columns exist; the others are absent and become empty).
    """
    cols = [F.col(c) for c in ("source_file", "line_number", "feed", "content", "error")]
    for feed in feeds:
        present = F.col(feed.table).isNotNull() if only is None or only is feed else F.lit(False)
        cols.append(present.alias(feed.table))
    for child, (parent, _) in CHILD_LINKS.items():
        owner = FEED_BY_NAME[parent]
        if owner in feeds:
            has = only is None or only is owner
            cols.append((F.when(F.col(child).isNotNull(), F.size(F.col(child))) if has
                         else F.lit(None).cast("int")).alias(child))
    return flat.select(*cols)

