"""Literal resources through the flatteners: accepted rows, errors and children."""
import json

from tessera.operators.flatten import accepted_rows, child_rows, flatten_feeds
from tessera.sources.lines import FEED_BY_NAME

from made_tables import lines_frame

P = "Patient/p1"


def _flat(spark, feed, *resources):
    contents = [r if isinstance(r, str) else json.dumps(r) for r in resources]
    return flatten_feeds(lines_frame(spark, feed, *contents), [FEED_BY_NAME[feed]])


def _errors(flat):
    return [r.error for r in flat.orderBy("line_number").collect()]


def test_organization_envelope(spark):
    flat = _flat(spark, "Organization",
                 {"resourceType": "Organization", "id": " o1 ", "name": ["", " North "]},
                 {"resourceType": "organization", "id": "o2"},
                 {"resourceType": "Organization", "id": 7},
                 {"resourceType": "Organization", "id": ["", " k "], "name": 5},
                 "[]", "", "{bad")
    assert _errors(flat) == [None, "wrong_resource_type", "missing_id", None, "not_object", "invalid_json"]
    rows = accepted_rows(flat, "organization").orderBy("id").collect()
    assert [(r.id, r.name) for r in rows] == [("k", None), ("o1", "North")]


def test_condition_codes_and_category(spark):
    base = {"resourceType": "Condition", "subject": {"reference": P},
            "code": {"coding": [{"code": "A"}, {"code": "B", "display": "Bee"}]}}
    flat = _flat(spark, "Condition",
                 dict(base, id="c1", category=[{"coding": [{"code": "x", "display": "X"}]}, 5]),
                 dict(base, id="c2", category={"coding": [{"code": "x"}]}),
                 dict(base, id="c3", category=[{"coding": [{"code": "x"}]}, 5]),
                 dict(base, id="c4", subject={}),
                 dict(base, id="c5", subject=None, encounter={"reference": "Encounter/a_b"}),
                 dict(base, id="c6", subject={"reference": " Patient/p2 "}, encounter={"reference": "Patient/x"}))
    assert _errors(flat) == [None, "bad_shape", "bad_shape", "missing_reference", "malformed_reference",
                             "wrong_reference_type"]
    row = accepted_rows(flat, "condition").collect()[0]
    assert (row.condition_code, row.condition_code_display) == ("A", "Bee")
    assert (row.category_code, row.category_display) == ("x", "X")


def test_procedure_icu_accepts_lone_category(spark):
    flat = _flat(spark, "ProcedureICU",
                 {"resourceType": "Procedure", "id": "p1", "category": {"coding": [{"code": "c"}]},
                  "performedPeriod": {"start": "s", "end": "e"}},
                 {"resourceType": "Procedure", "id": "p2", "performedPeriod": "x"})
    assert _errors(flat) == [None, "bad_shape"]
    row = accepted_rows(flat, "procedure_icu").collect()[0]
    assert (row.category_code, row.performed_start, row.performed_end) == ("c", "s", "e")


def test_encounter_period_lenient_icu_strict(spark):
    enc = _flat(spark, "Encounter", {"resourceType": "Encounter", "id": "e1", "period": "x",
                                     "location": [{"location": {"reference": "Location/l1"},
                                                   "period": {"start": "a"}},
                                                  {"location": {"reference": "Location/l1"}}]})
    assert _errors(enc) == [None]
    assert accepted_rows(enc, "encounter").collect()[0].start_date is None
    stays = child_rows(enc, "encounter_location").collect()
    assert [(s.encounter_id, s.location_id, s.start_date) for s in stays] == [("e1", "l1", "a"), ("e1", "l1", None)]
    icu = _flat(spark, "EncounterICU",
                {"resourceType": "Encounter", "id": "i1", "period": "x"},
                {"resourceType": "Encounter", "id": "i2", "location": [{"period": {}}]},
                {"resourceType": "Encounter", "id": "i3", "location": {"location": {"reference": "Location/l"}}})
    assert _errors(icu) == ["bad_shape", "missing_reference", "bad_shape"]


def test_micro_org_derived_from_and_members(spark):
    base = {"resourceType": "Observation"}
    flat = _flat(spark, "ObservationMicroOrg",
                 dict(base, id="o1", derivedFrom=[{"reference": " "}, {"reference": "Observation/t1"}],
                      hasMember={"reference": "Observation/m1"}),
                 dict(base, id="o2", hasMember=[{"reference": " "}]),
                 dict(base, id="o3", derivedFrom=[5, {"reference": "Observation/t1"}]))
    assert _errors(flat) == [None, "missing_reference", "bad_shape"]
    row = accepted_rows(flat, "observation_micro_org").collect()[0]
    assert row.derived_from_observation_micro_test_id == "t1"
    members = child_rows(flat, "observation_micro_org_has_member").collect()
    assert [(m.observation_micro_org_id, m.member_observation_id) for m in members] == [("o1", "m1")]


def test_patient_extensions(spark):
    race = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
    sex = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-birthsex"
    flat = _flat(spark, "Patient",
                 {"resourceType": "Patient", "id": "p1", "name": [{"family": " "}, {"family": "Lee"}],
                  "extension": [{"url": race, "extension": [{"url": "text", "valueString": " White "}]},
                                {"url": sex, "valueCode": "F"}]},
                 {"resourceType": "Patient", "id": "p2", "extension": [{"url": race, "extension": []}]})
    assert _errors(flat) == [None, "bad_extension"]
    row = accepted_rows(flat, "patient").collect()[0]
    assert (row.name, row.race, row.birthsex) == ("Lee", "White", "F")


def test_vital_sign_components_and_quantities(spark):
    flat = _flat(spark, "ObservationVitalSignsED",
                 {"resourceType": "Observation", "id": "v1", "valueQuantity": {"value": 7.0, "unit": 5},
                  "component": [{}, {"code": {"coding": [{"code": "hr"}]}, "valueQuantity": {"value": 0.00001}}]},
                 {"resourceType": "Observation", "id": "v2", "component": [3]})
    assert _errors(flat) == [None, "bad_shape"]
    row = accepted_rows(flat, "observation_vital_signs_ed").collect()[0]
    assert (row.value, row.value_unit) == ("7.0", None)
    comps = child_rows(flat, "observation_vital_signs_ed_component").collect()
    assert [(c.component_code, c.value) for c in comps] == [("hr", "1e-05")]


def test_lab_unit_numbers_kept(spark):
    flat = _flat(spark, "ObservationLabevents",
                 {"resourceType": "Observation", "id": "l1", "valueQuantity": {"value": 2.50, "unit": 5},
                  "referenceRange": {"low": {"value": 1}}, "note": {"text": " n "}},
                 {"resourceType": "Observation", "id": "l2", "extension": {"url": "x"}})
    assert _errors(flat) == [None, "bad_extension"]
    row = accepted_rows(flat, "observation_labevents").collect()[0]
    assert (row.value, row.value_unit, row.reference_low_value, row.note) == ("2.5", "5", "1", "n")


def test_medication_mix_repeated_ingredient(spark):
    item = {"itemReference": {"reference": "Medication/m1"}}
    flat = _flat(spark, "MedicationMix",
                 {"resourceType": "Medication", "id": "x1", "ingredient": [item, item],
                  "identifier": [{"system": "other", "value": "o"}, {"system": "a/MEDICATION-MIX", "value": "mm"}]},
                 {"resourceType": "Medication", "id": "x2", "ingredient": [item, {"itemReference": {}}]})
    assert _errors(flat) == [None, "missing_reference"]
    assert accepted_rows(flat, "medication_mix").collect()[0].identifier == "mm"
    assert child_rows(flat, "medication_mix_ingredient").count() == 2


def test_medication_request_dosage_per_column(spark):
    flat = _flat(spark, "MedicationRequest",
                 {"resourceType": "MedicationRequest", "id": "r1",
                  "dosageInstruction": [{"text": "first"},
                                        {"route": {"coding": [{"code": "PO"}]},
                                         "doseAndRate": [{"doseQuantity": {"value": 5, "unit": "mg"}}]}]},
                 {"resourceType": "MedicationRequest", "id": "r2", "dosageInstruction": {"text": "x"}},
                 {"resourceType": "MedicationRequest", "id": "r3", "dispenseRequest": {"validityPeriod": "x"}})
    assert _errors(flat) == [None, "bad_shape", "bad_shape"]
    row = accepted_rows(flat, "medication_request").collect()[0]
    assert (row.dosage_text, row.route_code, row.dose_value, row.dose_unit) == ("first", "PO", "5", "mg")
