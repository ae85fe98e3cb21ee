"""One made-up resource per feed with its whole expected row, and changes that must set the line aside."""
import json

import pytest

from tessera.operators.flatten import accepted_rows, child_rows, flatten_feeds
from tessera.plans.schema import TABLE_BY_NAME
from tessera.sources.lines import FEED_BY_NAME

from made_tables import lines_frame


def coded(code, display=None):
    """A concept whose first coding is blank, so that the second one must be found."""
    return {"coding": [{"code": " ", "display": ""}, {"code": f" {code} ", "display": display}]}


def to(target):
    return {"reference": f" {target} "}


PATIENT = {"subject": to("Patient/p1")}
ADMISSION = {"encounter": to("Encounter/e1")}
CONTEXT = {"context": to("Encounter/e1")}
OBSERVATION = PATIENT | {"status": " final ", "code": coded("o", "Obs"), "category": coded("k", "Kind"), "effectiveDateTime": "2180-01-02"}
CHARTED = OBSERVATION | ADMISSION | {"issued": ["", "2180-01-03"]}
DOSAGE = {"dosage": {"text": " by drip ", "dose": {"value": 2.0, "unit": "mg", "code": "MG"}, "method": coded("push")}}
DILUTION = "http://mimic.mit.edu/fhir/mimic/StructureDefinition/dilution-details"
PRIORITY = "http://mimic.mit.edu/fhir/mimic/StructureDefinition/lab-priority"
BAD_PATIENT = ({"subject": to("Group/p1")}, "wrong_reference_type")

# Feed: resource, row after the id, changes to the resource with the error that each gives.
CASES = {
    "Location": (
        {"name": ["", " Ward 1 "], "managingOrganization": to("Organization/o1")},
        ("Ward 1", "o1"),
        [({"managingOrganization": "Organization/o1"}, "bad_shape"), ({"managingOrganization": to("Organization/a b")}, "malformed_reference")]),
    "EncounterED": (
        PATIENT | {"partOf": to("Encounter/e1"), "serviceProvider": to("Organization/o1"), "status": "finished", "class": {"code": "EMER"},
                   "period": {"start": "s", "end": " "}, "hospitalization": {"admitSource": coded("WALK"), "dischargeDisposition": coded("HOME")},
                   "identifier": [{"value": 5}, {"value": " 77 "}], "location": "not read"},
        ("e1", "p1", "o1", "finished", "EMER", "s", None, "WALK", "HOME", "77"),
        [BAD_PATIENT, ({"partOf": {}}, "missing_reference"), ({"hospitalization": {"admitSource": "WALK"}}, "bad_shape")]),
    "Medication": (
        {"code": coded("m"), "status": "active",
         "identifier": [7, {"system": "x/MIMIC-medication-ndc", "value": " "}, {"system": "x/mimic-medication-ndc", "value": "n1"},
                        {"system": "x/mimic-medication-ndc", "value": "n2"}, {"system": "x/mimic-medication-name", "value": "Salt"},
                        {"system": "other", "value": "unused"}]},
        ("m", "active", "n1", None, "Salt"), []),
    "Specimen": (
        PATIENT | {"type": coded("BLD", "Blood"), "collection": {"collectedDateTime": "t"}, "identifier": [{"value": "s9"}]},
        ("p1", "BLD", "Blood", "t", "s9"),
        [BAD_PATIENT, ({"collection": "t"}, "bad_shape"), ({"type": ["BLD"]}, "bad_shape")]),
    "ConditionED": (
        PATIENT | ADMISSION | {"code": coded("I10", "Tension"), "category": [coded("dx"), {"coding": [{"display": "Diagnosis"}]}, 5]},
        ("p1", "e1", "I10", "Tension", "dx", "Diagnosis"),
        [BAD_PATIENT, ({"category": coded("dx")}, "bad_shape")]),
    "Procedure": (
        PATIENT | ADMISSION | {"status": "completed", "code": coded("0W", "Drain"), "performedDateTime": " t "},
        ("p1", "e1", "completed", "0W", "Drain", "t"), [BAD_PATIENT, ({"code": "0W"}, "bad_shape")]),
    "ProcedureED": (
        PATIENT | ADMISSION | {"status": 5, "code": coded("vs"), "performedDateTime": "t"},
        ("p1", "e1", None, "vs", None, "t"), [({"encounter": to("Encounter/")}, "malformed_reference")]),
    "ObservationLabevents": (
        OBSERVATION | {"specimen": to("Specimen/s1"), "issued": "i", "identifier": {"value": "lab1"}, "note": [5, {"text": "hazy"}],
                       "valueQuantity": {"value": 7, "unit": "g", "code": 3}, "extension": [{"url": f" {PRIORITY} ", "valueString": "STAT"}],
                       "referenceRange": [{"low": {"value": 0.00001}}, {"low": {"unit": "g"}, "high": {"value": "9", "unit": "g"}}]},
        ("p1", "s1", "final", "o", "Obs", "k", "Kind", "2180-01-02", "i", "lab1", "7", "g", "3", "1e-05", "g", "9", "g", "STAT", "hazy"),
        [({"referenceRange": [5]}, "bad_shape"), ({"extension": {"url": PRIORITY}}, "bad_extension")]),
    "ObservationMicroTest": (
        OBSERVATION | ADMISSION | {"specimen": to("Specimen/s1"), "valueString": "grown", "valueCodeableConcept": coded("pos", "Positive")},
        ("p1", "s1", "e1", "final", "o", "Obs", "k", "Kind", "2180-01-02", "grown", "pos", "Positive"),
        [BAD_PATIENT, ({"valueCodeableConcept": "pos"}, "bad_shape"), ({"category": ["k"]}, "bad_shape")]),
    "ObservationMicroSusc": (
        OBSERVATION | {"derivedFrom": [{"reference": ""}, to("Observation/g1")], "identifier": [{"value": "sus1"}], "note": {"text": "n"},
                       "valueCodeableConcept": coded("R", "Resistant"),
                       "extension": [{"url": "other"}, {"url": DILUTION, "valueQuantity": {"value": 4.0, "comparator": "<="}},
                                     {"url": DILUTION, "valueQuantity": {"value": 8}}]},
        ("p1", "g1", "final", "o", "Obs", "k", "Kind", "2180-01-02", "sus1", "R", "Resistant", "4.0", "<=", "n"),
        [({"extension": [{"url": DILUTION}]}, "bad_extension"), ({"extension": {}}, "bad_extension"), ({"extension": [5]}, "bad_extension"),
         ({"derivedFrom": [to("Specimen/g1")]}, "wrong_reference_type")]),
    "ObservationChartevents": (
        CHARTED | {"valueQuantity": {"value": 1e-05, "unit": 5, "code": "c"}, "valueString": "calm"},
        ("p1", "e1", "final", "o", "Obs", "k", "2180-01-03", "2180-01-02", "1e-05", None, "c", "calm"),
        [BAD_PATIENT, ({"valueQuantity": 5}, "bad_shape")]),
    "ObservationDatetimeevents": (
        CHARTED | {"valueDateTime": "2180-01-04"},
        ("p1", "e1", "final", "o", "Obs", "k", "2180-01-03", "2180-01-02", "2180-01-04"), [({"code": 5}, "bad_shape")]),
    "ObservationOutputevents": (
        CHARTED | {"valueQuantity": {"value": True, "unit": "ml"}},
        ("p1", "e1", "final", "o", "Obs", "k", "2180-01-03", "2180-01-02", None, "ml", None), [({"valueQuantity": [1]}, "bad_shape")]),
    "ObservationED": (
        OBSERVATION | ADMISSION | {"partOf": to("Procedure/r1"), "valueString": ["", "pale"], "dataAbsentReason": coded("unknown", "Unknown")},
        ("p1", "e1", "r1", "final", "o", "Obs", "k", "Kind", "2180-01-02", "pale", "unknown", "Unknown"),
        [({"partOf": [5, to("Procedure/r1")]}, "bad_shape"), ({"dataAbsentReason": "unknown"}, "bad_shape")]),
    "MedicationDispense": (
        PATIENT | CONTEXT | {
            "authorizingPrescription": to("MedicationRequest/q1"), "status": "completed", "identifier": [{"value": "d1"}],
            "medicationCodeableConcept": coded("m"),
            "dosageInstruction": [{"route": coded("PO")}, {"route": coded("IV"), "timing": {"code": coded("Q6H")}}]},
        ("p1", "e1", "q1", "completed", "d1", "m", "PO", "Q6H"),
        [({"authorizingPrescription": [to("Patient/q1")]}, "wrong_reference_type"), ({"dosageInstruction": {}}, "bad_shape"),
         ({"dosageInstruction": [{"timing": "Q6H"}]}, "bad_shape")]),
    "MedicationDispenseED": (
        PATIENT | CONTEXT | {"status": "completed", "whenHandedOver": "t", "medicationCodeableConcept": coded("m") | {"text": " Salt "}},
        ("p1", "e1", "completed", "t", "Salt", "m"), [BAD_PATIENT, ({"medicationCodeableConcept": "Salt"}, "bad_shape")]),
    "MedicationAdministration": (
        PATIENT | CONTEXT | DOSAGE | {"request": to("MedicationRequest/q1"), "status": "completed", "effectiveDateTime": "t",
                                      "medicationCodeableConcept": coded("m")},
        ("p1", "e1", "q1", "completed", "t", "m", "by drip", "2.0", "mg", "MG", "push"),
        [({"dosage": "2 mg"}, "bad_shape"), ({"dosage": {"dose": 2}}, "bad_shape"), ({"request": {"reference": " "}}, "missing_reference")]),
    "MedicationAdministrationICU": (
        PATIENT | CONTEXT | DOSAGE | {"status": "completed", "effectivePeriod": {"start": "not read"}, "category": [coded("drip")],
                                      "medicationCodeableConcept": coded("m", "Salt")},
        ("p1", "e1", "completed", None, "drip", "m", "Salt", "2.0", "mg", "MG", "push"),
        [({"category": [5]}, "bad_shape"), ({"dosage": {"method": "push"}}, "bad_shape")]),
    "MedicationStatementED": (
        PATIENT | CONTEXT | {"status": "unknown", "dateAsserted": "t", "medicationCodeableConcept": coded("m", "Salt") | {"text": ["", "salt"]}},
        ("p1", "e1", "unknown", "t", "salt", "m", "Salt"), [BAD_PATIENT]),
}


@pytest.mark.parametrize("name", CASES)
def test_row_and_rejected_changes(spark, name):
    feed, (resource, expected, changes) = FEED_BY_NAME[name], CASES[name]
    whole = {"resourceType": feed.resource_type, "id": " r1 "} | resource
    lines = [whole, *(whole | change for change, _ in changes), {"resourceType": feed.resource_type, "id": "bare"}]
    flat = flatten_feeds(lines_frame(spark, name, *map(json.dumps, lines)), [feed]).cache()
    assert [r.error for r in flat.orderBy("line_number").collect()] == [None, *(error for _, error in changes), None]
    rows = accepted_rows(flat, feed.table)
    assert rows.columns == list(TABLE_BY_NAME[feed.table].column_names)
    assert {tuple(r) for r in rows.collect()} == {("r1", *expected), ("bare", *[None] * len(expected))}


def test_icu_stay_locations(spark):
    stay = {"location": to("Location/l1"), "period": {"start": " a ", "end": 5}}
    lines = [{"resourceType": "Encounter", "id": "i1", "location": [stay, stay, {"location": to("Location/l2")}]},
             {"resourceType": "Encounter", "id": "i2", "location": [stay, {"location": to("Location/l2"), "period": "a"}]},
             {"resourceType": "Encounter", "id": "i3", "location": []}]
    flat = flatten_feeds(lines_frame(spark, "EncounterICU", *map(json.dumps, lines)), [FEED_BY_NAME["EncounterICU"]])
    rows = sorted(map(tuple, child_rows(flat, "encounter_icu_location").collect()), key=str)
    assert rows == [("i1", "l1", "a", None), ("i1", "l1", "a", None), ("i1", "l2", None, None)]
