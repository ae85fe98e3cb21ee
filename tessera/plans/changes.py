"""What differs between two loads of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.schema import TABLES
from tessera.plans.warehouse import Load


def _rows(load: Load, is_new: bool) -> DataFrame:
    """A digest of every row of the 34 tables, under the main table and id that it belongs to."""
    load.prepare_all()
    return reduce(DataFrame.unionAll, [
        load.table(t.name).select(
            F.lit(t.parent or t.name).alias("table_name"),
            F.col(t.columns[0].name).alias("id"),
            F.lit(not t.is_child).alias("is_main"),
            F.sha2(F.to_json(F.struct(*t.column_names)), 256).alias("digest"),
            F.lit(is_new).alias("is_new"),
        )
        for t in TABLES
    ])


def resource_changes(old: Load, new: Load) -> DataFrame:
    """``table_name, id, change`` for every resource that was added, removed or changed.

    Two versions of a resource are equal if they have the same set of rows in the
    main table and in its child table. Repeated rows and their order don't matter;
    a link that repair set to NULL on one side only does.
    """
    sides = _rows(old, False).unionAll(_rows(new, True)).groupBy("table_name", "id", "is_main", "digest").agg(
        F.bool_or(~F.col("is_new")).alias("in_old"), F.bool_or("is_new").alias("in_new"))
    resources = sides.groupBy("table_name", "id").agg(
        F.bool_or(F.col("is_main") & F.col("in_old")).alias("in_old"),
        F.bool_or(F.col("is_main") & F.col("in_new")).alias("in_new"),
        F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"),
    )
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").otherwise("changed")
    return resources.filter("differs").select("table_name", "id", change.alias("change"))
