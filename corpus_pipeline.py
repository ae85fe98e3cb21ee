"""Turn raw documents into token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame. All but the last return the
columns of ``documents``. Stages are written and read again in between, so each
starts from files, whatever happens to the executors of the one before. Null and
repeated values are treated as the operators' docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm.common import utf8
from tessera.llm.decontamination import benchmark_hits
from tessera.llm.line_chunks import drop_repeated_lines
from tessera.llm.pieces import encode_texts
from tessera.llm.quality_rules import keep_good
from tessera.llm.simhash import near_duplicates
from tessera.session import scratch_folder


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key, and the key's name, which no other column has.

    The key is the id and a digest of the text, so that rows without an id of
    their own differ; no id comes last.
    """
    name = "key" + "_" * max(map(len, docs.columns))
    return docs.withColumn(name, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5(utf8()).alias("digest"))), name


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one holds; ``n_chars`` follows the text.

    A document of which no line is left goes.
    """
    cut = drop_repeated_lines(docs).filter((F.col("n_removed_lines") == 0) | (F.col("text") != ""))
    return cut.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; missing ids come last."""
    keyed, key = _keyed(docs)
    others = near_duplicates(keyed, id_column=key).filter(F.col(key) > F.col("component_id")).select(key).distinct()
    return keyed.join(others, key, "left_anti").dropDuplicates([key]).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    keyed, key = _keyed(docs)
    hits = benchmark_hits(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=key)
    return keyed.join(hits.filter(jobs.contaminated()).select(key).distinct(), key, "left_anti").select(docs.columns)


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    return encode_texts(docs, jobs.piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each one keeps is written below the shared checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
