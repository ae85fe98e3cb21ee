"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows are numbered 0..n-1 in the order of their id. A Feistel network, which
permutes the numbers of an even bit width, is applied until the image is below
n again (cycle walking), so it permutes exactly 0..n-1. Row ``p`` of the
shuffled order goes to shard ``p % shards``, slot ``p // shards``: anyone who
knows n, the seed and the number of shards can compute where a row is, and
which row a slot holds, without reading the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage

ROUNDS = 6


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    """64-bit finaliser: every input bit changes about half of the output bits."""
    x = values + np.uint64(key & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The place of each row number in the shuffled order, or back again."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    rounds = range(ROUNDS)[::-1] if inverse else range(ROUNDS)
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in rounds:
            key = seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03
            if inverse:
                left, right = right ^ (_mixed(left, key) & mask), left
            else:
                left, right = right, left ^ (_mixed(right, key) & mask)
        moved = (left << half) | right
        out[walking] = moved
        walking = walking[moved >= np.uint64(count)]
    return out.astype(np.int64)


def number_rows(df: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the given order, without a single-task sort.

    Rows are range-partitioned and sorted, then written to the shared folder so
    that their partitions stay as they are; only one count per partition comes
    to the driver.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = ranged.withColumn("_at", F.monotonically_increasing_id())
    partition = F.shiftright("_at", 33)
    counts = dict(placed.groupBy(partition.cast("int").alias("p")).count().collect())
    starts, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        starts.append(total)
        total += counts.get(p, 0)
    start = F.element_at(F.lit(np.array(starts or [0], dtype=np.int64)), partition.cast("int") + 1)
    return placed.withColumn(name, start + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_at")


def shard_rows(df: DataFrame, *order: Column | str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0) to every row.

    Shard sizes differ by one row at most. Rows that are equal in all ``order``
    columns may trade places between runs. An empty table stays empty; columns
    of the input named ``shard``, ``slot`` or ``row_number`` are replaced.
    """
    numbered = number_rows(df.drop("shard", "slot", "row_number"), *order)
    count = numbered.count()

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    return (numbered.withColumn("_place", shuffled("row_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)))
            .drop("_place", "row_number"))
