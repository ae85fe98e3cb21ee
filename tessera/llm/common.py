"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, scratch_folder

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, but as compressed files, and without leaving the shuffle files of ``df`` on the disks."""
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, "step")
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; a missing text is empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
