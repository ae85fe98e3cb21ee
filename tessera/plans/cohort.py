"""Extract the tables of some patients, without a trace of the others."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integrity
from tessera.operators.flatten import CHILD_LINKS, child_rows
from tessera.plans.schema import TABLE_BY_NAME, TABLES, Table
from tessera.plans.warehouse import Load


def _of_cohort(load: Load, table: Table, chosen: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of a table that belong to the ``chosen`` patients, or all rows of a table without patients.

    The rows of a list follow the main row of their own line. Its patient counts
    as the published row has it: where repair clears links to unknown patients,
    only ``known`` ones of the chosen count.
    """
    main = TABLE_BY_NAME[table.parent or table.name]
    link = {c.name: c for c in main.columns}.get("patient_id")
    if main.name == "patient":
        return load.table("patient").join(chosen, F.col("id") == F.col("_patient"), "left_semi")
    if link is None:
        return load.table(table.name)
    if not table.is_child:
        return load.table(table.name).join(chosen, F.col("patient_id") == F.col("_patient"), "left_semi")
    of_line = F.col(f"{main.name}.patient_id")
    lines = load.flat(CHILD_LINKS[table.name][0])
    return child_rows(lines.join(known if link.policy == "repair" else chosen, of_line == F.col("_patient"), "left_semi"), table.name)


def extract_cohort(spark: SparkSession, load: Load, patient_ids: DataFrame, folder: str) -> DataFrame:
    """Store the 34 tables of a cohort below ``folder``, and count their rows and the links cut.

    ``patient_ids`` has one column of ids; NULL and repeated ones are ignored. Tables
    without patients are kept whole. A link to a row that exists but stays behind
    becomes NULL (``cut_links``), and a link that had no parent before is left alone.
    """
    load.prepare_all()
    chosen = patient_ids.toDF("_patient").filter("_patient IS NOT NULL").distinct()
    chosen.write.parquet(f"{folder}/_patients")
    chosen = spark.read.parquet(f"{folder}/_patients")
    known = chosen.join(load.table("patient"), F.col("_patient") == F.col("id"), "left_semi")

    def kept(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/_kept/{name}")

    frames = {t: _of_cohort(load, t, chosen, known) for t in TABLES}
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda t: frames[t].write.parquet(f"{folder}/_kept/{t.name}"), TABLES))
        missing = integrity.link_index(kept).filter(~F.col("found")).drop("found")
        parents = {(t.name, c.name): c.references for t in TABLES for c in t.columns if c.references}
        parent = F.create_map(*(F.lit(x) for (t, c), p in parents.items() for x in (f"{t}.{c}", p)))
        missing = missing.withColumn("parent", parent[F.concat_ws(".", "table_name", "column_name")])
        existing = reduce(DataFrame.unionAll, [
            load.table(p).select(F.lit(p).alias("parent"), F.col("id").alias("value")) for p in sorted(set(parents.values()))])
        missing.join(existing, ["parent", "value"], "left_semi").write.parquet(f"{folder}/_cut_links")
        cut = spark.read.parquet(f"{folder}/_cut_links")
        counts = {(r.table_name, r.column_name): (r.ids, r.links) for r in cut.groupBy("table_name", "column_name").agg(
            F.count("*").alias("ids"), F.sum("rows").alias("links")).collect()}

        def settle(table: Table) -> None:
            number = {c.name: counts[table.name, c.name][0] for c in table.columns if (table.name, c.name) in counts}
            ids = {c: cut.filter((F.col("table_name") == table.name) & (F.col("column_name") == c)).select(
                F.col("value").alias("_key")) for c in number}
            integrity.nullify_orphans(kept(table.name), ids, missing_counts=number, missing_ids=ids).write.parquet(f"{folder}/{table.name}")

        list(pool.map(settle, TABLES))

    def report(table: Table) -> DataFrame:
        links = sum(n for (name, _), (_, n) in counts.items() if name == table.name)
        return spark.read.parquet(f"{folder}/{table.name}").agg(F.count("*").alias("rows")).select(
            F.lit(table.name).alias("table_name"), "rows", F.lit(links).cast("bigint").alias("cut_links"))

    return reduce(DataFrame.unionAll, map(report, TABLES))
