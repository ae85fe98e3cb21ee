"""Corpus jobs: each takes a Spark session and a folder of tables, and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars) and, where a
job compares or learns, ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (compression_quality, conversation_repair, decontamination, identifiers, jaccard_join, line_chunks, periodic_runs,
                         pieces, quality_rules, relative_parse, run_length_index, sharding, simhash)

SHARDS = 8
GOOD_FROM = 0.3  # the least score that counts as good
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _joined_digest(values: str) -> Column:
    """SHA-256 of the comma-joined strings of an array column."""
    return F.sha2(F.array_join(values, ",").cast("binary"), 256)


def _spelled(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.getField("kind"), s.getField("start"), s.getField("end"))), ",")


def _in_order(spans: Column) -> Column:
    """Spans by start, then by kind as :data:`identifiers.FORMS` lists them; learned ones come last."""
    def placed(span: Column) -> Column:
        known = F.array_position(F.array(*map(F.lit, identifiers.FORMS)), span["kind"])
        return F.struct(span["start"].alias("start"), F.when(known > 0, known).otherwise(len(identifiers.FORMS) + 1).alias("rank"),
                        span["end"].alias("end"), span["kind"].alias("kind"))

    return F.array_sort(F.transform(spans, placed))


def _is_kind(kind: str):
    return lambda span: span.getField("kind") == kind


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal identifiers in all documents."""
    found = identifiers.find_identifiers(_table(spark, folder, "documents"))
    counts = [F.size(F.filter("by_form", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in identifiers.FORMS]
    return found.select("doc_id", *counts, F.sha2(_spelled(F.col("by_form")).cast("binary"), 256).alias("base_sha256"),
                        _spelled(_in_order(F.concat("by_form", "learned"))).alias("spans"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and say which ones the quality rules keep."""
    docs, text = _table(spark, folder, "documents"), F.coalesce("text", F.lit(""))
    measures = (quality_rules.n_words, quality_rules.word_chars, quality_rules.n_symbols, quality_rules.n_dup_lines,
                quality_rules.n_repeat_words)
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = quality_rules.too_short(words) | quality_rules.repetitive(words, repeated)
    style = quality_rules.first_rejection(quality_rules.order_rules(docs, quality_rules.style_rules(text)))
    measured = docs.select("doc_id", "text", *(m(text).alias(m.__name__) for m in measures))
    return measured.select("doc_id", *(m.__name__ for m in measures), failed.alias("base_failed"),
                           F.when(failed, False).otherwise(style.isNull()).alias("kept"))


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents without the 50-byte strings that an earlier one holds."""
    return run_length_index.cut_repeated_bytes(_table(spark, folder, "documents")).drop("kept")


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents without the 50-word sequences that an earlier one holds."""
    return relative_parse.cut_repeated_words(_table(spark, folder, "documents")).drop("kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by their fingerprints of four-word shingles."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, most_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def piece_model() -> bytes:
    """The piece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the piece model, and check that decoding gives them back."""
    return pieces.encode_texts(_table(spark, folder, "documents"), piece_model())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(docs, "doc_id", "text_crc32", "size", shards=SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model learned from the labelled ones that are not held out.

    A fifth of the ids is held out, by checksum; a missing id counts as held out.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    docs = _table(spark, folder, "documents")
    model = compression_quality.fit_quality(docs, _table(spark, folder, "labels").filter(~held_out))
    return compression_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def cut_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of all documents without the runs of lines that an earlier one holds."""
    cut = line_chunks.drop_repeated_lines(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_lines", "n_removed_lines", F.col("text").alias("kept_text"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count, for all documents, the words that lie in passages of benchmark items.

    A document is contaminated if these are a twentieth of its words or more.
    """
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       _joined_digest("item_ids").alias("items_sha256"), contaminated().alias("contaminated"))


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the one repeated most often, and digests of all runs and of the collapsed text."""
    def more_often(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    found = periodic_runs.find_periodic_runs(docs)
    best = F.aggregate("runs", F.get("runs", F.lit(0)), more_often)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest repair's cost and edits, and a digest of the repaired turns."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return conversation_repair.repair_conversations(turns).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n").cast("binary"), 256).alias("repaired_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))
