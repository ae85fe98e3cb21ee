"""Store tables of a load in a schema of the session's catalog, under names of one's own.

Every run writes new folders and then points the stored tables at them, so
storing again replaces the rows that readers find, and a run that fails midway
leaves the tables as they were. Folders of earlier runs stay until their owner
removes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.flatten import rejected_lines
from tessera.plans.schema import TABLE_BY_NAME, TABLE_NAMES
from tessera.plans.warehouse import Load
from tessera.sources.lines import FEED_BY_TABLE

NAME = re.compile("[A-Za-z_][A-Za-z0-9_]*")
REJECTS = "_rejected_lines"  # follows a main table's stored name


def store_tables(spark: SparkSession, load: Load, schema: str, stored_name: Callable[[str], str], folder: str,
                 tables: Iterable[str] = TABLE_NAMES) -> dict[str, str]:
    """Store ``tables`` of a load below ``folder``, and return their full names.

    Beside each main table stand the lines that its feed set aside. To store a
    single feed, name its main table and, if it has one, its child table. Names
    with other characters than letters, digits and underscores, or with a leading
    digit, raise ValueError before anything is written.
    """
    names = {t: stored_name(t) for t in tables}
    for name in (schema, *names.values()):
        if not NAME.fullmatch(name):
            raise ValueError(f"{name!r} is no valid name for a schema or table")
    if len({n.lower() for n in names.values()}) < len(names):
        raise ValueError("two tables would be stored under the same name")
    load.prepare_tables(list(names))
    frames = {name: load.table(t) for t, name in names.items()}
    frames |= {name + REJECTS: rejected_lines(load.flat(FEED_BY_TABLE[t])) for t, name in names.items() if not TABLE_BY_NAME[t].is_child}
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda name: frames[name].write.parquet(f"{folder}/{name}"), frames))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name, frame in frames.items():
        columns = ", ".join(f"{c} {kind}" for c, kind in frame.dtypes)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({columns}) USING parquet LOCATION '{folder}/{name}'")
        spark.sql(f"ALTER TABLE {schema}.{name} SET LOCATION '{folder}/{name}'")
    return {t: f"{schema}.{name}" for t, name in names.items()}


def filled_columns(spark: SparkSession, stored: dict[str, str]) -> DataFrame:
    """For every column of the stored tables: its place, the table's rows, and the rows with a value."""

    def report(table: str, name: str) -> DataFrame:
        columns = TABLE_BY_NAME[table].column_names
        counts = spark.table(name).agg(F.count("*").alias("_rows"), *(F.count(c).alias(c) for c in columns))
        return counts.select(F.inline(F.array(*(
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("stored_name"), F.lit(c).alias("column_name"),
                     F.lit(i).alias("position"), F.col("_rows").alias("rows"), F.col(c).alias("filled")) for i, c in enumerate(columns, 1)))))

    return reduce(DataFrame.unionAll, (report(*item) for item in stored.items()))
