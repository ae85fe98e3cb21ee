"""Analysis queries over the published tables of a load.

Each function takes a :class:`~tessera.plans.warehouse.Load` and returns a
DataFrame. All of them read the repaired tables (links to unknown parents are
NULL) with repeated rows kept, join on text ids exactly as stored, and treat
NULL as a group of its own.

Joins to a parent table go against the parent's rows as they are, so a parent
id present twice joins twice. Counts of distinct patients run as a two-level
aggregation (group and patient first, then group), which Spark plans with a
partial aggregation on each side of the shuffle, so one dominant patient
collapses on the map side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.warehouse import Load


def _tables(load: Load, *names: str) -> None:
    """Prepare every table a query reads in one go."""
    load.prepare_tables(list(names))


def _count() -> Column:
    return F.count(F.lit(1))


def encounters_by_class_gender(load: Load) -> DataFrame:
    """Hospital encounters and distinct patients per encounter class and gender."""
    _tables(load, "encounter", "patient")
    enc = load.table("encounter").select("patient_id", "class_code")
    pat = load.table("patient").select(F.col("id").alias("patient_id"), "gender")
    joined = enc.join(pat, "patient_id")
    return joined.groupBy("class_code", "gender").agg(
        _count().alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
    )


def patient_demographics(load: Load) -> DataFrame:
    """Patients per gender, race, ethnicity and birth sex."""
    _tables(load, "patient")
    return load.table("patient").groupBy("gender", "race", "ethnicity", "birthsex").agg(
        _count().alias("patients"),
        F.count_distinct("id").alias("distinct_ids"),
    )


_ACTIVITY = (
    ("encounter", "encounters"),
    ("encounter_ed", "ed_stays"),
    ("encounter_icu", "icu_stays"),
    ("condition", "conditions"),
    ("procedure", "procedures"),
    ("observation_labevents", "lab_results"),
    ("medication_request", "medication_requests"),
)


def patient_activity_counts(load: Load) -> DataFrame:
    """Per distinct patient id, rows pointing at it in seven fact tables.

    The facts are stacked into one (patient, kind) stream and counted in one
    aggregation, which combines partially per map task, then pivoted; one join
    attaches the counts to the patient ids.
    """
    _tables(load, "patient", *[t for t, _ in _ACTIVITY])
    stacked = None
    for table, name in _ACTIVITY:
        part = load.table(table).select(F.col("patient_id"), F.lit(name).alias("kind")).filter(
            F.col("patient_id").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("patient_id").pivot("kind", [n for _, n in _ACTIVITY]).agg(_count())
    patients = load.table("patient").select(F.col("id").alias("patient_id")).distinct()
    joined = patients.join(counts, "patient_id", "left")
    return joined.select(
        "patient_id",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for _, n in _ACTIVITY],
    )


def encounter_locations_named(load: Load) -> DataFrame:
    """Each hospital encounter's location stays with the location's name."""
    _tables(load, "encounter_location", "location")
    stays = load.table("encounter_location")
    locations = load.table("location").select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    return stays.join(locations, "location_id", "left").select(
        "encounter_id", "location_id", "location_name", "start_date", "end_date")


def icu_stay_locations(load: Load) -> DataFrame:
    """Each ICU stay's location segments with patient and location name."""
    _tables(load, "encounter_icu", "encounter_icu_location", "location")
    segments = load.table("encounter_icu_location")
    stays = load.table("encounter_icu").select(F.col("id").alias("encounter_icu_id"), "patient_id")
    locations = load.table("location").select(F.col("id").alias("location_id"), F.col("name").alias("location_name"))
    return (
        segments.join(stays, "encounter_icu_id", "left")
        .join(locations, "location_id", "left")
        .select("encounter_icu_id", "patient_id", "location_id", "location_name", "start_date", "end_date")
    )


def ed_stays_with_admission(load: Load) -> DataFrame:
    """Each ED stay with the hospital encounter it belongs to."""
    _tables(load, "encounter", "encounter_ed")
    ed = load.table("encounter_ed").select(
        F.col("id").alias("ed_id"), "encounter_id",
        F.col("start_date").alias("ed_start_date"),
        F.col("discharge_disposition_code").alias("ed_disposition"),
    )
    hosp = load.table("encounter").select(
        F.col("id").alias("_hid"),
        F.col("class_code").alias("hospital_class_code"),
        F.col("start_date").alias("hospital_start_date"),
    )
    return ed.join(hosp, ed["encounter_id"] == hosp["_hid"], "left").select(
        "ed_id", "encounter_id", "ed_start_date", "ed_disposition", "hospital_class_code", "hospital_start_date")


def medication_mix_contents(load: Load) -> DataFrame:
    """Each mix's ingredient medications, how often each is listed, and its name."""
    _tables(load, "medication", "medication_mix_ingredient")
    pairs = load.table("medication_mix_ingredient").groupBy("medication_mix_id", "medication_id").agg(
        _count().alias("occurrences"))
    names = load.table("medication").groupBy(F.col("id").alias("medication_id")).agg(
        F.min("name").alias("medication_name"))
    return pairs.join(names, "medication_id", "left").select(
        "medication_mix_id", "medication_id", "occurrences", "medication_name")


def medication_order_fulfillment(load: Load) -> DataFrame:
    """Per medication order, the dispenses and administrations pointing back to it."""
    _tables(load, "medication_administration", "medication_dispense", "medication_request")
    dispenses = load.table("medication_dispense").groupBy(F.col("medication_request_id").alias("request_id")).agg(
        _count().alias("dispenses"))
    administrations = load.table("medication_administration").groupBy(
        F.col("medication_request_id").alias("request_id")).agg(_count().alias("administrations"))
    orders = load.table("medication_request").select(F.col("id").alias("request_id")).distinct()
    return (
        orders.join(dispenses, "request_id", "left")
        .join(administrations, "request_id", "left")
        .select("request_id",
                F.coalesce("dispenses", F.lit(0)).cast("bigint").alias("dispenses"),
                F.coalesce("administrations", F.lit(0)).cast("bigint").alias("administrations"))
    )


def lab_results_by_specimen_type(load: Load) -> DataFrame:
    """Lab results and patients per specimen type and lab test code."""
    _tables(load, "observation_labevents", "specimen")
    labs = load.table("observation_labevents").select("specimen_id", "observation_code", "patient_id")
    specimens = load.table("specimen").select(F.col("id").alias("specimen_id"), "specimen_type_code")
    return labs.join(specimens, "specimen_id").groupBy("specimen_type_code", "observation_code").agg(
        _count().alias("results"),
        F.count_distinct("patient_id").alias("patients"),
    )


def micro_susceptibility_chain(load: Load) -> DataFrame:
    """Each susceptibility result traced to its organism, test and specimen."""
    _tables(load, "observation_micro_org", "observation_micro_susc", "observation_micro_test")
    susc = load.table("observation_micro_susc").select(
        F.col("id").alias("susc_id"), "antibiotic_code", "interpretation_code",
        F.col("derived_from_observation_micro_org_id").alias("_org"))
    org = load.table("observation_micro_org").select(
        F.col("id").alias("organism_id"), "organism_code",
        F.col("derived_from_observation_micro_test_id").alias("_test"))
    test = load.table("observation_micro_test").select(
        F.col("id").alias("test_id"), F.col("observation_code").alias("test_code"), "specimen_id")
    return (
        susc.join(org, susc["_org"] == org["organism_id"], "left")
        .join(test, F.col("_test") == test["test_id"], "left")
        .select("susc_id", "antibiotic_code", "interpretation_code", "organism_id", "organism_code",
                "test_id", "test_code", "specimen_id")
    )


def vital_signs_with_components(load: Load) -> DataFrame:
    """ED vital-sign components with their parent observation's patient and time."""
    _tables(load, "observation_vital_signs_ed", "observation_vital_signs_ed_component")
    comps = load.table("observation_vital_signs_ed_component")
    parents = load.table("observation_vital_signs_ed").select(
        F.col("id").alias("observation_vital_signs_ed_id"), "patient_id", "effective_at")
    return comps.join(parents, "observation_vital_signs_ed_id").select(
        F.col("observation_vital_signs_ed_id").alias("observation_id"), "patient_id", "effective_at",
        "component_code", "value", "value_unit")


def condition_code_counts(load: Load) -> DataFrame:
    """Diagnoses per condition code across hospital and ED conditions."""
    _tables(load, "condition", "condition_ed")
    both = (
        load.table("condition").select("condition_code", "patient_id", F.lit(0).alias("_ed"))
        .unionByName(load.table("condition_ed").select("condition_code", "patient_id", F.lit(1).alias("_ed")))
    )
    return both.groupBy("condition_code").agg(
        _count().alias("rows"),
        F.sum("_ed").cast("bigint").alias("ed_rows"),
        F.count_distinct("patient_id").alias("patients"),
    )


# A finite decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.
NUMERIC_TEXT = r"^[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def finite_number(column: str) -> Column:
    """A text column as a double; text that is no finite decimal number is NULL."""
    number = F.when(F.col(column).rlike(NUMERIC_TEXT), F.col(column).try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def lab_value_summary(load: Load) -> DataFrame:
    """Counts and numeric statistics of lab values per test code and unit."""
    _tables(load, "observation_labevents")
    labs = load.table("observation_labevents").select("observation_code", "value_unit", "value")
    return labs.select("observation_code", "value_unit", finite_number("value").alias("_x")).groupBy(
        "observation_code", "value_unit").agg(
        _count().alias("results"),
        F.count("_x").alias("numeric_results"),
        F.min("_x").alias("min_value"),
        F.max("_x").alias("max_value"),
        F.avg("_x").alias("mean_value"),
    )


def chart_item_counts_per_patient(load: Load) -> DataFrame:
    """Charted ICU observations per patient and item code, and how many carry a value."""
    _tables(load, "observation_chartevents")
    chart = load.table("observation_chartevents")
    return chart.groupBy("patient_id", "observation_code").agg(
        _count().alias("observations"),
        F.count_if(F.col("value").isNotNull() | F.col("value_string").isNotNull()).alias("with_value"),
    )


def icu_medication_exposure(load: Load) -> DataFrame:
    """Per ICU medication code: administrations, distinct patients and encounters."""
    _tables(load, "medication_administration_icu")
    admin = load.table("medication_administration_icu")
    return admin.groupBy("medication_code").agg(
        _count().alias("administrations"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("encounter_id").alias("encounters"),
    )
