"""Link repair and the publication checks on small literal tables."""
from pyspark.sql import functions as F

from tessera.operators import integrity

from made_tables import Tables, sorted_rows


def test_nullify_orphans_each_column_alone(spark):
    cond = spark.createDataFrame(
        [("c1", "p1", "e1"), ("c2", "p1", "eX"), ("c3", "pX", "e1"), ("c4", "pX", "eX"), ("c5", None, None)],
        "id string, patient_id string, encounter_id string")
    patients = spark.createDataFrame([("p1",), ("p1",)], "id string")
    encounters = spark.createDataFrame([("e1",)], "id string")
    out = integrity.nullify_orphans(cond, {"patient_id": patients, "encounter_id": encounters})
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("c1", "p1", "e1"), ("c2", "p1", None), ("c3", None, "e1"), ("c4", None, None),
                    ("c5", None, None)]
    again = integrity.nullify_orphans(out, {"patient_id": patients, "encounter_id": encounters})
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_links_of_a_table_share_one_broadcast(spark):
    """An id that one column misses may be known to the parent of another."""
    child = spark.createDataFrame([("a", "x", "y"), ("b", "y", "x"), ("c", "x", "x")], "id string, patient_id string, encounter_id string")
    patients, encounters = spark.createDataFrame([("x",)], "id string"), spark.createDataFrame([("y",)], "id string")
    out = integrity.nullify_orphans(child, {"patient_id": patients, "encounter_id": encounters})
    assert sorted_rows(out) == [("a", "x", "y"), ("b", None, None), ("c", "x", None)]
    out.collect()
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin") == 2 and final.count("- BroadcastExchange") == 1


def test_hot_dangling_id_is_spread_when_ids_are_shuffled(spark):
    """Above the broadcast limit, the rows of one dangling id and those without a link meet in many parts."""
    rows = [(f"c{i}", ["gone", None, "p1"][i % 3]) for i in range(3000)]
    child = spark.createDataFrame(rows, "id string, patient_id string")
    patients = spark.createDataFrame([("p1",)], "id string")
    out = integrity.nullify_orphans(child, {"patient_id": patients}, broadcast_limit=0)
    assert sorted_rows(out) == sorted(((i, p if p == "p1" else None) for i, p in rows), key=repr)
    part = F.pmod(F.xxhash64("id", "patient_id"), F.lit(integrity.LINK_PARTS))
    sizes = [r["count"] for r in child.filter("patient_id = 'gone'").groupBy(part).count().collect()]
    assert len(sizes) == integrity.LINK_PARTS and max(sizes) < 3 * 1000 / integrity.LINK_PARTS


def test_links_are_reported_by_policy(spark):
    """A much repeated id counts all its rows; strict links are no part of the repair reports, nor the other way."""
    tables = Tables(
        spark, organization=[{"id": "o1"}], patient=[{"id": "p1"}, {"id": "p1"}, {"id": "p2", "managing_organization_id": "gone"}],
        specimen=[*[{"id": "s", "patient_id": "hot"}] * 50, {"id": "s", "patient_id": "p1"}, {"id": "s", "patient_id": "p1"}, {"id": "s"}],
        encounter=[{"id": "e", "patient_id": "lost", "organization_id": "o1"}] * 2).table
    index = integrity.link_index(tables)
    assert sorted_rows(integrity.existing_references(index)) == [("specimen", "patient_id", "p1")]
    assert sorted_rows(integrity.orphan_report(index)) == [("specimen", "patient_id", "hot", 50)]
    assert sorted_rows(integrity.foreign_key_violations(index)) == [
        ("encounter", "patient_id", "lost", 2), ("patient", "managing_organization_id", "gone", 1)]


def test_column_limits_and_duplicates(spark):
    tables = {}
    for t in integrity.TABLES:
        cols = ", ".join(f"{c} string" for c in t.column_names)
        tables[t.name] = spark.createDataFrame([], cols)
    tables["organization"] = spark.createDataFrame(
        [("o1", "n"), ("o1", "m"), ("x" * 65, None)], "id string, name string")
    tables["encounter_location"] = spark.createDataFrame(
        [(None, "l", "s", "e")], "encounter_id string, location_id string, start_date string, end_date string")
    limits = sorted(tuple(r) for r in integrity.column_limit_violations(tables.__getitem__, spark).collect())
    assert limits == [("encounter_location", "encounter_id", "null_required", 1),
                      ("organization", "id", "too_long", 1)]
    dups = [tuple(r) for r in integrity.duplicate_ids(tables.__getitem__, spark).collect()]
    assert dups == [("organization", "o1", 2)]
