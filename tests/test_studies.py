"""Clinical studies and version changes over small hand-made tables, with results stated by hand."""
from datetime import datetime, timedelta
import random

from pyspark.sql import functions as F

from tessera.plans import studies
from tessera.plans.changes import resource_changes

from made_tables import Tables, sorted_rows


def test_instant_reads_dates_offsets_and_refuses_other_text(spark):
    texts = ["2020-01-02", "2020-01-02T00:00:00", "2020-01-02T05:30:00.5+05:30", "2020-01-01T19:00:00-05:00",
             "2020-13-02", "2020-01-02 00:00:00", "2020-01", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_millis(studies.instant("t"))).collect()]
    day = 1577923200000
    assert got == [day, day, day + 500, day, None, None, None, None, None]


def test_timeline_positions_count_earlier_events(spark):
    load = Tables(
        spark,
        encounter=[{"id": "e1", "patient_id": "p", "start_date": "2020-01-01"},
                   {"id": "e1", "patient_id": "p", "start_date": "2020-01-01"},
                   {"id": "e2", "patient_id": None, "start_date": "2020-01-01"}],
        specimen=[{"id": "s1", "patient_id": "p", "collected_at": "2020-01-03T02:00:00+02:00"},
                  {"id": "s2", "patient_id": "q", "collected_at": "2020-01-03"},
                  {"id": "s3", "patient_id": "p", "collected_at": "soon"}],
        observation_chartevents=[{"id": "c1", "patient_id": "p", "effective_at": "2020-01-03T00:00:00"},
                                 {"id": "c2", "patient_id": "p", "effective_at": "2020-01-03T00:00:01"}])
    got = sorted_rows(studies.patient_timeline(load).select("patient_id", "position", "event_id"))
    assert got == [("p", 1, "e1"), ("p", 1, "e1"), ("p", 3, "c1"), ("p", 3, "s1"), ("p", 5, "c2"), ("q", 1, "s2")]


def test_first_day_counts_a_value_once_per_stay(spark):
    stay = {"id": "i1", "patient_id": "p", "start_date": "2020-01-01T12:00:00"}
    value = {"patient_id": "p", "observation_code": "hr", "value_unit": "bpm"}
    load = Tables(
        spark,
        encounter_icu=[stay, dict(stay, end_date="2020-01-05"), stay,
                       {"id": "i2", "patient_id": "p", "start_date": "2020-01-02", "end_date": "2020-01-02T01:00:00"}],
        observation_chartevents=[
            dict(value, effective_at="2020-01-01T12:00:00", value="60"),
            dict(value, effective_at="2020-01-02T01:00:00", value="80"),
            dict(value, effective_at="2020-01-02T12:00:00", value="999"),
            dict(value, effective_at="2020-01-01T11:59:59", value="999"),
            dict(value, effective_at="2020-01-01T13:00:00", value="high"),
            dict(value, effective_at="2020-01-01T13:00:00", value="1e1", value_unit=None)])
    assert sorted_rows(studies.icu_first_day_measurements(load)) == [
        ("i1", "hr", "bpm", 2, 60.0, 80.0, 70.0), ("i1", "hr", None, 1, 10.0, 10.0, 10.0),
        ("i2", "hr", "bpm", 1, 80.0, 80.0, 80.0)]


def test_stays_are_not_broadcast_to_meet_charted_values(spark):
    load = Tables(spark, encounter_icu=[{"id": "i1", "patient_id": "p", "start_date": "2020-01-01"}],
                  observation_chartevents=[{"patient_id": "p", "effective_at": "2020-01-01", "value": "7"}])
    measured = studies.icu_first_day_measurements(load)
    assert sorted_rows(measured) == [("i1", None, None, 1, 7.0, 7.0, 7.0)]
    assert "Broadcast" not in measured._jdf.queryExecution().executedPlan().toString()


def test_readmissions_match_a_comparison_of_all_pairs(spark):
    def at(day):
        return f"2020-{1 + day // 28:02d}-{1 + day % 28:02d}"

    rows = []
    for i in range(60):
        start = (i * 37) % 200
        rows.append({"id": f"e{i % 40}", "patient_id": ["p", "q", None][i % 7 % 3], "start_date": at(start),
                     "end_date": at(start + i % 5) if i % 11 else None,
                     "discharge_disposition_code": ["home", "snf", None][i % 3]})
    load = Tables(spark, encounter=rows)

    from datetime import date
    expected = {}
    for d in rows:
        if d["patient_id"] is None or d["end_date"] is None:
            continue
        waits = [(date.fromisoformat(s["start_date"]) - date.fromisoformat(d["end_date"])).days for s in rows
                 if s["patient_id"] == d["patient_id"] and s["id"] != d["id"]]
        waits = [w for w in waits if 0 < w <= 30]
        expected.setdefault(d["discharge_disposition_code"], []).append(min(waits) if waits else None)
    got = {r[0]: (r[1], r[2], r[3]) for r in studies.readmissions_within_30_days(load).collect()}
    assert set(got) == set(expected)
    for code, waits in expected.items():
        found = [w for w in waits if w is not None]
        assert got[code][:2] == (len(waits), len(found))
        assert abs(got[code][2] - sum(found) / len(found)) < 1e-9


def test_later_version_of_an_encounter_is_no_readmission(spark):
    first = {"id": "a", "patient_id": "p", "start_date": "2020-01-01", "end_date": "2020-01-02"}
    load = Tables(spark, encounter=[first, dict(first, start_date="2020-01-05", end_date=None)])
    assert sorted_rows(studies.readmissions_within_30_days(load)) == [(None, 1, 0, None)]
    load = Tables(spark, encounter=[first, dict(first, start_date="2020-01-05", end_date=None),
                                    {"id": "b", "patient_id": "p", "start_date": "2020-01-08"}])
    assert sorted_rows(studies.readmissions_within_30_days(load)) == [(None, 1, 1, 6.0)]


def test_antibiogram_ignores_repeated_organisms(spark):
    def susc(code, patient="p", org="o1"):
        return {"derived_from_observation_micro_org_id": org, "antibiotic_code": "A", "interpretation_code": code,
                "patient_id": patient}

    load = Tables(
        spark,
        observation_micro_org=[{"id": "o1", "organism_code": "ec"}, {"id": "o1", "organism_code": "ec"},
                               {"id": "o2", "organism_code": None}],
        observation_micro_susc=[susc("S"), susc("S", "q"), susc("R"), susc("I", None), susc("s"),
                                susc(None, org="o2"), susc("S", org="gone"), susc("S", org=None)])
    assert sorted_rows(studies.antibiogram(load)) == [
        ("ec", "A", 5, 2, 2, 1, 1, 0.5), (None, "A", 1, 1, 0, 0, 0, None)]


def test_changes_compare_rows_and_child_rows_as_sets(spark):
    old = Tables(spark,
                 organization=[{"id": "same"}, {"id": "same"}, {"id": "gone"}, {"id": "named"}],
                 encounter=[{"id": "e"}, {"id": "f"}],
                 encounter_location=[{"encounter_id": "e", "location_id": "l"}])
    new = Tables(spark,
                 organization=[{"id": "same"}, {"id": "named", "name": "N"}, {"id": "Gone"}],
                 encounter=[{"id": "e"}, {"id": "f"}],
                 encounter_location=[{"encounter_id": "e", "location_id": "m"}])
    assert sorted_rows(resource_changes(old, new)) == [
        ("encounter", "e", "changed"), ("organization", "Gone", "added"), ("organization", "gone", "removed"),
        ("organization", "named", "changed")]
    assert resource_changes(new, new).count() == 0


def test_hourly_series_is_gapless_up_to_the_end_of_the_last_version(spark):
    stay = {"id": "i1", "patient_id": "p", "start_date": "2020-01-01T22:30:00"}
    value = {"patient_id": "p", "observation_code": "hr"}
    load = Tables(
        spark,
        encounter_icu=[dict(stay, end_date="2020-03-01"), dict(stay, end_date="2020-01-02T02:30:00"),
                       {"id": "i2", "patient_id": "p", "start_date": "2020-01-02", "end_date": "2020-01-02"},
                       {"id": "i3", "patient_id": "p", "start_date": "2020-01-02"}],
        observation_chartevents=[
            dict(value, effective_at="2020-01-01T23:30:00", value="60"), dict(value, effective_at="2020-01-01T23:30:00", value="60"),
            dict(value, effective_at="2020-01-02T00:29:59.999999", value="90"),
            dict(value, effective_at="2020-01-02T01:30:00", value="10"), dict(value, effective_at="2020-01-02T02:30:00", value="999"),
            dict(value, effective_at="2020-01-01T22:29:59", value="999"), dict(value, effective_at="2020-01-01T22:30:00", value="high"),
            dict(value, effective_at="2020-01-01T22:30:00", value="5", value_unit="bpm")])
    assert sorted_rows(studies.icu_hourly_series(load)) == sorted([
        ("i1", "hr", None, 1, 3, 70.0), ("i1", "hr", None, 2, 0, 70.0), ("i1", "hr", None, 3, 1, 10.0),
        ("i1", "hr", "bpm", 0, 1, 5.0), *(("i1", "hr", "bpm", h, 0, 5.0) for h in (1, 2, 3))], key=repr)


def test_eras_match_a_walk_through_all_exposures(spark):
    random.seed(5)
    day, first = timedelta(days=1), datetime(2020, 1, 1)
    exposures, rows = {}, {"medication_request": [], "medication_administration": [], "medication_administration_icu": []}
    for i in range(300):
        patient, drug = random.choice("pqr"), random.choice("AB")
        start = first + random.randrange(3000) * day
        end = start + random.choice([-5, 0, 1, 40, 100]) * day
        table = random.choice(list(rows))
        if table == "medication_request":
            rows[table].append({"patient_id": patient, "medication_id": f"m{drug}", "validity_start": f"{start:%Y-%m-%d}",
                                "validity_end": f"{end:%Y-%m-%d}" if i % 3 else None})
            end = max(start, end) if i % 3 else start
        else:
            rows[table].append({"patient_id": patient, "medication_code": drug, "effective_at": f"{start:%Y-%m-%dT%H:%M:%S}"})
            end = start
        exposures.setdefault((patient, drug), []).append((start, end))
    rows["medication_request"] += [{"patient_id": "p", "medication_id": "mA"}, {"medication_id": "mA", "validity_start": "2020-01-01"}]
    medication = [{"id": "mA", "code": "A"}, {"id": "mA", "code": "A"}, {"id": "mB", "code": "B"}, {"id": "mC"}]

    expected = []
    for key, spans in exposures.items():
        eras = []
        for start, end in sorted(spans):
            if eras and start <= eras[-1][1] + 30 * day:
                eras[-1] = (eras[-1][0], max(end, eras[-1][1]), eras[-1][2] + 1)
            else:
                eras.append((start, end, 1))
        expected += [(*key, *era) for era in eras]
    got = studies.medication_eras(Tables(spark, medication=medication, **rows))
    assert sorted_rows(got) == sorted(expected, key=repr)


def test_catalog_takes_the_most_frequent_display(spark):
    def lab(code, display, value_code=None):
        return {"observation_code": code, "observation_code_display": display, "value_code": value_code, "category_display": "lost"}

    load = Tables(spark, medication=[{"code": "x", "name": "no display"}], observation_labevents=[
        lab("a", "Zinc"), lab("a", "Zinc"), lab("a", "Iron"), lab("a", None), lab("b", "two"), lab("b", "Two"), lab("c", None, "mg"), lab(None, "z")])
    assert sorted_rows(studies.code_catalog(load)) == [
        ("medication", "code", "x", None, 0, 1), ("observation_labevents", "observation_code", "a", "Zinc", 2, 4),
        ("observation_labevents", "observation_code", "b", "Two", 2, 2), ("observation_labevents", "observation_code", "c", None, 0, 1),
        ("observation_labevents", "value_code", "mg", None, 0, 1)]
