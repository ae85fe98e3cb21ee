"""Analysis queries over small hand-made tables with repeated parents, unknown links and NULL groups."""
from tessera.plans import analytics

from made_tables import Tables, sorted_rows


def test_encounters_by_class_gender_counts_repeated_patients_twice(spark):
    load = Tables(
        spark,
        patient=[{"id": "p", "gender": "f"}, {"id": "p", "gender": "f"}, {"id": "q"}, {"id": "r", "gender": "m"}],
        encounter=[{"patient_id": "p", "class_code": "IMP"}, {"patient_id": "q", "class_code": "IMP"}, {"patient_id": "q", "class_code": "IMP"},
                   {"patient_id": "p"}, {"class_code": "IMP"}, {"patient_id": "gone", "class_code": "IMP"}])
    assert sorted_rows(analytics.encounters_by_class_gender(load)) == [("IMP", "f", 2, 1), ("IMP", None, 2, 1), (None, "f", 2, 1)]


def test_patient_demographics_groups_missing_values(spark):
    load = Tables(spark, patient=[{"id": "p", "gender": "f"}, {"id": "p", "gender": "f"}, {"id": "q", "gender": "f"},
                                  {"id": "r", "gender": "f", "race": "White"}, {"id": "s"}])
    assert sorted_rows(analytics.patient_demographics(load)) == [
        ("f", "White", None, None, 1, 1), ("f", None, None, None, 3, 2), (None, None, None, None, 1, 1)]


def test_patient_activity_lists_each_patient_once(spark):
    load = Tables(
        spark,
        patient=[{"id": "p"}, {"id": "p"}, {"id": "q"}],
        encounter=[{"patient_id": "p"}, {"patient_id": "p"}, {}], encounter_icu=[{"patient_id": "p"}],
        observation_labevents=[{"patient_id": "p"}, {"patient_id": "gone"}])
    assert sorted_rows(analytics.patient_activity_counts(load)) == [("p", 2, 0, 1, 0, 0, 1, 0), ("q", 0, 0, 0, 0, 0, 0, 0)]


def test_encounter_locations_keep_stays_without_a_known_location(spark):
    load = Tables(
        spark,
        location=[{"id": "l", "name": "Ward"}, {"id": "l", "name": "Ward B"}],
        encounter_location=[{"encounter_id": "e", "location_id": "l", "start_date": "s"}, {"encounter_id": "e", "location_id": "gone"},
                            {"encounter_id": "f"}])
    assert sorted_rows(analytics.encounter_locations_named(load)) == [
        ("e", "gone", None, None, None), ("e", "l", "Ward B", "s", None), ("e", "l", "Ward", "s", None), ("f", None, None, None, None)]


def test_icu_stay_locations_name_patient_and_ward(spark):
    load = Tables(
        spark,
        encounter_icu=[{"id": "i", "patient_id": "p"}], location=[{"id": "l", "name": "Ward"}],
        encounter_icu_location=[{"encounter_icu_id": "i", "location_id": "l", "start_date": "s", "end_date": "e"},
                                {"encounter_icu_id": "i", "location_id": "gone"}])
    assert sorted_rows(analytics.icu_stay_locations(load)) == [("i", "p", "gone", None, None, None), ("i", "p", "l", "Ward", "s", "e")]


def test_ed_stays_without_admission_stay(spark):
    load = Tables(
        spark,
        encounter=[{"id": "e", "class_code": "IMP", "start_date": "h"}],
        encounter_ed=[{"id": "a", "encounter_id": "e", "start_date": "s", "discharge_disposition_code": "ADMIT"}, {"id": "b"}])
    assert sorted_rows(analytics.ed_stays_with_admission(load)) == [("a", "e", "s", "ADMIT", "IMP", "h"), ("b", None, None, None, None, None)]


def test_mix_contents_count_repeats_and_name_each_medication_once(spark):
    item = {"medication_mix_id": "x", "medication_id": "m"}
    load = Tables(spark, medication=[{"id": "m", "name": "Salt"}, {"id": "m", "name": "Brine"}, {"id": "m"}],
                  medication_mix_ingredient=[item, item, item | {"medication_id": "gone"}])
    assert sorted_rows(analytics.medication_mix_contents(load)) == [("x", "gone", 1, None), ("x", "m", 2, "Brine")]


def test_order_fulfillment_does_not_multiply_counts(spark):
    points = {"medication_request_id": "r"}
    load = Tables(spark, medication_request=[{"id": "r"}, {"id": "r"}, {"id": "s"}], medication_dispense=[points, points, {}],
                  medication_administration=[points, points, points])
    assert sorted_rows(analytics.medication_order_fulfillment(load)) == [("r", 2, 3), ("s", 0, 0)]


def test_lab_results_by_specimen_type_need_a_specimen(spark):
    lab = {"specimen_id": "s", "observation_code": "na", "patient_id": "p"}
    load = Tables(spark, specimen=[{"id": "s", "specimen_type_code": "BLD"}, {"id": "t"}],
                  observation_labevents=[lab, lab, lab | {"patient_id": None}, lab | {"specimen_id": "t"}, lab | {"specimen_id": None}])
    assert sorted_rows(analytics.lab_results_by_specimen_type(load)) == [("BLD", "na", 3, 1), (None, "na", 1, 1)]


def test_susceptibility_chain_ends_where_a_link_is_missing(spark):
    load = Tables(
        spark,
        observation_micro_test=[{"id": "t", "observation_code": "culture", "specimen_id": "s"}],
        observation_micro_org=[{"id": "o", "organism_code": "ec", "derived_from_observation_micro_test_id": "t"}, {"id": "lone"}],
        observation_micro_susc=[
            {"id": "a", "antibiotic_code": "A", "interpretation_code": "R", "derived_from_observation_micro_org_id": "o"},
            {"id": "b", "derived_from_observation_micro_org_id": "lone"}, {"id": "c"}])
    assert sorted_rows(analytics.micro_susceptibility_chain(load)) == [
        ("a", "A", "R", "o", "ec", "t", "culture", "s"), ("b", None, None, "lone", None, None, None, None),
        ("c", None, None, None, None, None, None, None)]


def test_vital_sign_components_carry_patient_and_time(spark):
    load = Tables(spark, observation_vital_signs_ed=[{"id": "v", "patient_id": "p", "effective_at": "t"}],
                  observation_vital_signs_ed_component=[{"observation_vital_signs_ed_id": "v", "component_code": "sys", "value": "120",
                                                         "value_unit": "mmHg"}])
    assert sorted_rows(analytics.vital_signs_with_components(load)) == [("v", "p", "t", "sys", "120", "mmHg")]


def test_condition_counts_join_both_sources(spark):
    one = {"condition_code": "I10", "patient_id": "p"}
    load = Tables(spark, condition=[one, one, {"patient_id": "p"}], condition_ed=[one | {"patient_id": "q"}, one | {"patient_id": None}])
    assert sorted_rows(analytics.condition_code_counts(load)) == [("I10", 4, 2, 2), (None, 1, 0, 1)]


def test_lab_values_that_are_no_finite_number_count_as_results_only(spark):
    lab = {"observation_code": "na", "value_unit": "g"}
    texts = ["1", "3.0", "-1e0", "1e999", "NaN", "<5", "1d", None]
    load = Tables(spark, observation_labevents=[*(lab | {"value": v} for v in texts), {"observation_code": "na", "value": "x"}])
    assert sorted_rows(analytics.lab_value_summary(load)) == [("na", "g", 8, 3, -1.0, 3.0, 1.0), ("na", None, 1, 0, None, None, None)]


def test_chart_items_with_either_kind_of_value(spark):
    item = {"patient_id": "p", "observation_code": "hr"}
    load = Tables(spark, observation_chartevents=[item | {"value": "60"}, item | {"value_string": "calm"}, item, {"observation_code": "hr"}])
    assert sorted_rows(analytics.chart_item_counts_per_patient(load)) == [("p", "hr", 3, 2), (None, "hr", 1, 0)]


def test_icu_medication_exposure_counts_people_and_stays_once(spark):
    dose = {"medication_code": "m", "patient_id": "p", "encounter_id": "e"}
    load = Tables(spark, medication_administration_icu=[dose, dose, dose | {"encounter_id": "f"}, dose | {"patient_id": None, "encounter_id": None},
                                                        {"patient_id": "p"}])
    assert sorted_rows(analytics.icu_medication_exposure(load)) == [("m", 4, 1, 2), (None, 1, 1, 0)]
