"""Continuous ingestion of export lines with Structured Streaming.

Lines arrive as new Parquet files of ``(source_file, line_number, content)``
(one file or folder per export). A file-source stream picks them up; each
micro-batch is flattened exactly like a batch load and written under a folder
named by its batch id, with ``overwrite``: when a batch is replayed after a
failure it replaces its own output, and the checkpoint's commit log ensures a
committed batch is never read again. That gives exactly-once results across
stops and restarts without holding any state in memory.

* :func:`stream_feed_summary` keeps per-batch, per-feed counts; the current
  summary is their sum.
* :func:`stream_exports` sets rejected lines aside and keeps the 34 tables current
  (:mod:`tessera.streaming.tables`); a link that arrives before its parent waits for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.flatten import flatten_feeds, rejected_lines
from tessera.plans.warehouse import Load
from tessera.sources.files import file_system
from tessera.sources.lines import FEEDS, LINE_SCHEMA, LINE_TABLES, feed_of
from tessera.streaming.tables import add_batch

# Compressed input of one micro-batch.
BATCH_BYTES = 10 << 30


def read_line_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of export lines from Parquet files under ``path`` (a folder or glob)."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(path)


def _flatten_batch(batch: DataFrame):
    """Flatten a micro-batch, one line table's feeds at a time (small plans).

    Only line tables whose feeds occur in the batch are flattened; finding them
    collects at most one row per feed.
    """
    with_feed = batch.withColumn("_feed", feed_of(F.col("source_file")))
    present = {r["_feed"] for r in with_feed.select("_feed").distinct().collect()}
    for line_table in LINE_TABLES:
        feeds = [f for f in FEEDS if f.line_table == line_table]
        if not present.intersection(f.name for f in feeds):
            continue
        part = with_feed.filter(F.col("_feed").isin([f.name for f in feeds])).drop("_feed")
        yield line_table, flatten_feeds(part, feeds)


def _run(query_builder, checkpoint: str, trigger_once: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def stream_feed_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                       batch_bytes: int = BATCH_BYTES, until_caught_up: bool = True):
    """Start (or resume) the per-feed counting stream; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = None
        for _, flat in _flatten_batch(batch):
            part = flat.groupBy("feed").agg(
                F.count(F.lit(1)).alias("records_read"),
                F.count_if(F.col("error").isNull()).alias("records_inserted"),
                F.count_if(F.col("error").isNotNull()).alias("skipped_records"),
            )
            counts = part if counts is None else counts.unionByName(part)
        if counts is not None:
            counts.write.mode("overwrite").parquet(f"{output}/counts/batch={batch_id}")

    stream = read_line_stream(spark, source, batch_bytes)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, until_caught_up)


def feed_summary_from_stream(spark: SparkSession, output: str) -> DataFrame:
    """The current summary: per-batch counts summed, all 29 feeds present."""
    feeds = spark.createDataFrame([(f.name,) for f in FEEDS], "feed string")
    fs, path = file_system(spark, f"{output}/counts")
    if fs.exists(path):
        counts = spark.read.parquet(f"{output}/counts")
    else:  # nothing committed yet
        counts = spark.createDataFrame(
            [], "feed string, records_read bigint, records_inserted bigint, skipped_records bigint")
    totals = counts.groupBy("feed").agg(*[
        F.sum(c).alias(c) for c in ("records_read", "records_inserted", "skipped_records")])
    return feeds.join(totals, "feed", "left").select(
        "feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("records_read", "records_inserted", "skipped_records")])


def stream_exports(spark: SparkSession, source: str, output: str, checkpoint: str,
                   batch_bytes: int = BATCH_BYTES, until_caught_up: bool = True):
    """Start (or resume) the ingesting stream; returns the query."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        feeds: dict[str, DataFrame] = {}
        for line_table, flat in _flatten_batch(batch):
            path = f"{output}/flat/batch={batch_id}/{line_table}"
            flat.write.mode("overwrite").parquet(path)
            stored = spark.read.schema(flat.schema).parquet(path)
            feeds |= {r.feed: stored for r in stored.select("feed").distinct().collect()}
            rejected_lines(stored).write.mode("overwrite").parquet(f"{output}/rejects/line_table={line_table}/batch={batch_id}")
        add_batch(spark, output, batch_id, feeds, Load(spark, lambda t: None, lambda feed: feeds[feed.name]).staged)

    stream = read_line_stream(spark, source, batch_bytes)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, until_caught_up)
