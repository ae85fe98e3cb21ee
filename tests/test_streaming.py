"""Streams over the line tables end where the batch jobs are, across a restart."""
import json
import os

from made_tables import lines_frame

from tessera import jobs
from tessera.plans.schema import TABLE_NAMES
from tessera.plans.warehouse import Load
from tessera.sources.lines import read_line_tables
from tessera.streaming import exports, tables
from tessera.streaming.tables import current_counts, current_table, last_state


def _counts(spark, work):
    found = exports.feed_summary_from_stream(spark, f"{work}/out").filter("records_read > 0").collect()
    return {r.feed: (r.records_read, r.records_inserted) for r in found}


def test_a_stopped_stream_goes_on_where_it_ended(spark, tmp_path):
    good = [json.dumps({"resourceType": "Organization", "id": f"o{i}"}) for i in range(3)]
    arrived = f"{tmp_path}/lines"
    lines_frame(spark, "Organization", *good).write.parquet(arrived)
    exports.stream_feed_counts(spark, arrived, f"{tmp_path}/out", f"{tmp_path}/ckpt", batch_bytes=1)
    assert _counts(spark, tmp_path) == {"Organization": (3, 3)}
    lines_frame(spark, "Organization", "{broken", folder="bulk-2").write.mode("append").parquet(arrived)
    for _ in range(2):  # the second run finds nothing new
        exports.stream_feed_counts(spark, arrived, f"{tmp_path}/out", f"{tmp_path}/ckpt", batch_bytes=1)
    assert _counts(spark, tmp_path) == {"Organization": (4, 3)}


def test_stream_ingest_rows_match_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    streamed = sorted(tuple(r) for r in jobs.stream_ingest_exports(spark, folder).collect())
    batch = sorted(tuple(r) for r in jobs.table_row_counts(spark, folder).collect())
    assert streamed == batch


def test_tables_equal_a_batch_load_when_parents_come_last(spark, data_root, tmp_path):
    folder, arrived, out = os.path.join(data_root, "sf0.001"), f"{tmp_path}/lines", f"{tmp_path}/out"
    halves = [("chart_lines", "lab_lines", "medication_lines", "clinical_lines"), ("encounter_lines", "patient_lines", "formulary_lines", "site_lines")]
    waiting = []
    for tables in halves:
        read_line_tables(spark, folder, tables).coalesce(1).write.mode("append").parquet(arrived)
        exports.stream_exports(spark, arrived, out, f"{tmp_path}/ckpt")
        waiting.append(sum(r.waiting_links for r in current_counts(spark, out).collect()))
    load = Load.from_folder(spark, folder).prepare_all()
    assert waiting[0] > waiting[1] and waiting[1] == sum(r.rows for r in load.orphan_report().collect())
    for table in TABLE_NAMES:
        expected, found = load.table(table), current_table(spark, out, table)
        assert expected.exceptAll(found).isEmpty() and found.count() == expected.count(), table


def test_a_batch_that_is_run_again_changes_nothing(spark, tmp_path):
    arrived, out = f"{tmp_path}/lines", f"{tmp_path}/out"
    child = {"resourceType": "Condition", "id": "c1", "subject": {"reference": "Patient/p1"}}
    lines_frame(spark, "Condition", json.dumps(child)).coalesce(1).write.parquet(arrived)
    exports.stream_exports(spark, arrived, out, f"{tmp_path}/ckpt")
    assert [tuple(r)[:2] for r in current_table(spark, out, "condition").collect()] == [("c1", None)]
    lines_frame(spark, "Patient", json.dumps({"resourceType": "Patient", "id": "p1"})).coalesce(1).write.mode("append").parquet(arrived)
    exports.stream_exports(spark, arrived, out, f"{tmp_path}/ckpt")
    # The stream stopped before it noted that the second batch had ended.
    os.remove(f"{tmp_path}/ckpt/commits/1")
    if os.path.exists(f"{tmp_path}/ckpt/commits/.1.crc"):
        os.remove(f"{tmp_path}/ckpt/commits/.1.crc")
    exports.stream_exports(spark, arrived, out, f"{tmp_path}/ckpt")
    assert last_state(spark, out)[0] == 1
    assert [tuple(r)[:2] for r in current_table(spark, out, "condition").collect()] == [("c1", "p1")]
    assert current_table(spark, out, "patient").count() == 1


def test_waiting_links_of_a_table_share_one_broadcast(spark):
    rows = spark.createDataFrame([("a", "x", "y"), ("b", "y", "x"), ("c", None, "y")], "id string, patient_id string, encounter_id string")
    ids = {"patient": spark.createDataFrame([("x",)], "id string"), "encounter": spark.createDataFrame([("y",)], "id string")}
    out = tables._with_waiting(rows, {"patient_id": "patient", "encounter_id": "encounter"}, ids.get)
    assert {r.id: r[tables.WAITING] for r in out.collect()} == {"a": [], "b": ["patient_id", "encounter_id"], "c": []}
    final = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("- BroadcastExchange") <= 1


def test_waiting_ids_do_not_pass_through_the_driver(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "id string, patient_id string")
    out = tables._with_waiting(rows, {"patient_id": "patient"}, {"patient": spark.createDataFrame([("x",)], "id string")}.get)
    assert {r.id: r[tables.WAITING] for r in out.collect()} == {"a": [], "b": ["patient_id"], "c": []}
    assert "BroadcastExchange" not in out._jdf.queryExecution().executedPlan().toString()
