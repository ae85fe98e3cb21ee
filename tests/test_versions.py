"""Exports applied to a published version, and cohorts cut from a load."""
import json

import pytest

from tessera.plans.cohort import extract_cohort
from tessera.plans.merging import apply_export
from tessera.plans.warehouse import Load
from tessera.sources.lines import LINE_SCHEMA


def _to(target):
    return {"reference": target}


def _lines(spark, folder, *resources):
    return spark.createDataFrame([(f"{folder}/Mimic{feed}.ndjson.gz", i, json.dumps({"resourceType": feed.removesuffix("ICU")} | r))
                                  for i, (feed, r) in enumerate(resources)], LINE_SCHEMA)


def test_cohort_holds_no_trace_of_other_patients(spark, tmp_path):
    load = Load.from_lines(spark, _lines(
        spark, "bulk-1", ("Organization", {"id": "o1"}), ("Patient", {"id": "p1"}), ("Patient", {"id": "p2"}),
        ("Encounter", {"id": "e1", "subject": _to("Patient/p1"), "location": [{"location": _to("Location/l1")}]}),
        ("Encounter", {"id": "e2", "subject": _to("Patient/p2"), "location": [{"location": _to("Location/l1")}]}),
        ("Encounter", {"id": "e3", "subject": _to("Patient/gone")}),
        ("Condition", {"id": "c1", "subject": _to("Patient/p1"), "encounter": _to("Encounter/e2")}),
        ("Condition", {"id": "c2", "subject": _to("Patient/p1"), "encounter": _to("Encounter/e1")}),
        ("Condition", {"id": "c3", "subject": _to("Patient/p2"), "encounter": _to("Encounter/e1")}),
        ("Condition", {"id": "c4", "subject": _to("Patient/gone"), "encounter": _to("Encounter/e1")})))
    patients = spark.createDataFrame([("p1",), ("p1",), ("gone",), (None,)], "patient_id string")
    report = {r[0]: (r.rows, r.cut_links) for r in extract_cohort(spark, load, patients, str(tmp_path)).collect()}
    assert len(report) == 34
    assert {t: r for t, r in report.items() if r[0]} == {
        "organization": (1, 0), "patient": (1, 0), "encounter": (2, 0), "encounter_location": (1, 0), "condition": (2, 1)}
    stored = {r.id: (r.patient_id, r.encounter_id) for r in spark.read.parquet(f"{tmp_path}/condition").collect()}
    assert stored == {"c1": ("p1", None), "c2": ("p1", "e1")}
    assert {r.patient_id for r in spark.read.parquet(f"{tmp_path}/encounter").collect()} == {"p1", "gone"}
