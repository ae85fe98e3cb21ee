"""Runnable jobs: each takes a Spark session and a folder of line tables.

The folder holds the eight Parquet line tables (``site_lines.parquet`` …
``medication_lines.parquet``), one row per physical line of the bulk export
files. Every job reads the whole tables and returns a DataFrame; nothing is
collected except small run summaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans import analytics, mending, merging, storage, studies
from tessera.plans.changes import resource_changes
from tessera.plans.cohort import extract_cohort
from tessera.plans.refresh import full_refresh as _full_refresh
from tessera.plans.refresh import refresh_in_turn
from tessera.plans.warehouse import Load, line_reader
from tessera.session import configure, scratch_folder
from tessera.sources import database
from tessera.sources import lines as line_source
from tessera.streaming import exports
from tessera.streaming.tables import current_counts


def _load(spark: SparkSession, folder: str) -> Load:
    configure(spark)
    return Load.from_folder(spark, folder)


# -- sources ------------------------------------------------------------------

def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line, stripped, with file and physical line number."""
    configure(spark)
    return line_source.strip_lines(line_source.read_line_tables(spark, folder))


def parse_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line with its JSON error (NULL for one JSON object)."""
    return line_source.parse_json_lines(scan_lines(spark, folder))


# -- loads, one per table -------------------------------------------------------

def ingest_organization(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("organization")


def ingest_location(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("location")


def ingest_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("patient")


def ingest_encounter(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("encounter")


def ingest_encounter_location(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("encounter_location")


def ingest_encounter_ed(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("encounter_ed")


def ingest_encounter_icu(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("encounter_icu")


def ingest_encounter_icu_location(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("encounter_icu_location")


def ingest_medication(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication")


def ingest_medication_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_mix")


def ingest_medication_mix_ingredient(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_mix_ingredient")


def ingest_medication_request(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_request")


def ingest_specimen(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("specimen")


def ingest_condition(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("condition")


def ingest_condition_ed(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("condition_ed")


def ingest_procedure(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("procedure")


def ingest_procedure_ed(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("procedure_ed")


def ingest_procedure_icu(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("procedure_icu")


def ingest_observation_labevents(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_labevents")


def ingest_observation_micro_test(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_micro_test")


def ingest_observation_micro_org(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_micro_org")


def ingest_observation_micro_org_has_member(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_micro_org_has_member")


def ingest_observation_micro_susc(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_micro_susc")


def ingest_observation_chartevents(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_chartevents")


def ingest_observation_datetimeevents(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_datetimeevents")


def ingest_observation_outputevents(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_outputevents")


def ingest_observation_ed(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_ed")


def ingest_observation_vital_signs_ed(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_vital_signs_ed")


def ingest_observation_vital_signs_ed_component(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("observation_vital_signs_ed_component")


def ingest_medication_dispense(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_dispense")


def ingest_medication_dispense_ed(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_dispense_ed")


def ingest_medication_administration(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_administration")


def ingest_medication_administration_icu(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_administration_icu")


def ingest_medication_statement_ed(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table("medication_statement_ed")


# -- run reports and integrity -----------------------------------------------------

def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every line a load sets aside: feed, file, line and the first error."""
    return _load(spark, folder).rejects().select("feed", "source_file", "line_number", "error")


def rejected_line_text(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of :func:`reject_report` with their whole stripped text."""
    return _load(spark, folder).rejects().select("feed", "source_file", "line_number", "error", "content")


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and error code, how many lines were set aside (triage of bad exports)."""
    rejects = _load(spark, folder).rejects()
    return rejects.groupBy("feed", "error").agg(F.count(F.lit(1)).alias("lines"))


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).feed_summary()


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).table_row_counts()


def first_invalid_line(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).first_invalid_lines()


def existing_references(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).existing_references()


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).orphan_report()


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).foreign_key_violations()


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).duplicate_ids()


def column_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder).column_limit_violations()


def column_examples(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_examples(_load(spark, folder).prepare_all().table)


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.data_dictionary(spark, _load(spark, folder).prepare_all().table)


def dictionary_document(spark: SparkSession, folder: str) -> DataFrame:
    """Write the data dictionary below the checkpoint folder as YAML, and list every value read back from it."""
    return profile.dictionary_document(
        spark, _load(spark, folder).prepare_all().table, f"{scratch_folder(spark, 'dictionary')}/dictionary.yaml", "clinical",
        table_descriptions={"patient": " Patients: all # 1 "})


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish a new version below the session's checkpoint folder."""
    configure(spark)
    target = os.path.join(scratch_folder(spark, "warehouse"))
    return _full_refresh(spark, lambda t: line_source.read_line_tables(spark, folder, (t,)), target)


def mended_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new version without repeated ids and broken rows; count the rows left out."""
    configure(spark)
    return mending.mended_refresh(spark, lambda t: line_source.read_line_tables(spark, folder, (t,)), scratch_folder(spark, "warehouse"))


def _earlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/earlier_lines.parquet").select("source_file", "line_number", "content")


def published_version_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh from ``earlier_lines``, then from the line tables, and say which version readers find."""
    configure(spark)
    exports = line_reader(spark, _earlier_lines(spark, folder)), lambda t: line_source.read_line_tables(spark, folder, (t,))
    return refresh_in_turn(spark, exports, scratch_folder(spark, "warehouse"))


def store_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store all tables in the schema ``clinical_store``, each as ``t_`` and its name, and count filled values."""
    stored = storage.store_tables(spark, _load(spark, folder).prepare_all(), "clinical_store", "t_{}".format, scratch_folder(spark, "store"))
    return storage.filled_columns(spark, stored)


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Resources that the line tables add, remove or change against the export in ``earlier_lines``."""
    new = _load(spark, folder)
    return resource_changes(Load.from_lines(spark, _earlier_lines(spark, folder)), new)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a version from ``earlier_lines``, apply the line tables to it, and report what changed per table."""
    configure(spark)
    target = scratch_folder(spark, "warehouse")
    merging.apply_export(spark, line_reader(spark, _earlier_lines(spark, folder)), target)
    return merging.apply_export(spark, lambda t: line_source.read_line_tables(spark, folder, (t,)), target)


def cohort_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tables of all patients with an ICU stay, and count their rows and the links cut."""
    load = _load(spark, folder).prepare_all()
    return extract_cohort(spark, load, load.table("encounter_icu").select("patient_id"), scratch_folder(spark, "cohort"))


def load_relational_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables into an embedded database below the checkpoint folder.

    The embedded database lives in the driver's process, which suits local
    runs; on a cluster pass a server URL to
    :func:`tessera.sources.database.load_relational_database`.
    """
    load = _load(spark, folder).prepare_all()
    url = f"jdbc:derby:{scratch_folder(spark, 'database')}/db;create=true"
    return database.load_relational_database(
        spark, load.table, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


# -- streams ----------------------------------------------------------------------

def _line_table_glob(folder: str) -> str:
    return f"{folder}/{{{','.join(line_source.LINE_TABLES)}}}.parquet"


def stream_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the line tables in batches of limited size; return the running summary."""
    configure(spark)
    work = scratch_folder(spark, "stream-feed-summary")
    exports.stream_feed_counts(spark, _line_table_glob(folder), f"{work}/out", f"{work}/checkpoint")
    return exports.feed_summary_from_stream(spark, f"{work}/out")


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the line tables in batches of limited size; return rows per table."""
    configure(spark)
    work = scratch_folder(spark, "stream-ingest")
    exports.stream_exports(spark, _line_table_glob(folder), f"{work}/out", f"{work}/checkpoint")
    return current_counts(spark, f"{work}/out").select("table_name", "rows")


# -- analysis -------------------------------------------------------------------------

def encounters_by_class_gender(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.encounters_by_class_gender(_load(spark, folder))


def patient_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.patient_demographics(_load(spark, folder))


def patient_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.patient_activity_counts(_load(spark, folder))


def encounter_locations_named(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.encounter_locations_named(_load(spark, folder))


def icu_stay_locations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.icu_stay_locations(_load(spark, folder))


def ed_stays_with_admission(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ed_stays_with_admission(_load(spark, folder))


def medication_mix_contents(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.medication_mix_contents(_load(spark, folder))


def medication_order_fulfillment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.medication_order_fulfillment(_load(spark, folder))


def lab_results_by_specimen_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lab_results_by_specimen_type(_load(spark, folder))


def micro_susceptibility_chain(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.micro_susceptibility_chain(_load(spark, folder))


def vital_signs_with_components(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.vital_signs_with_components(_load(spark, folder))


def condition_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.condition_code_counts(_load(spark, folder))


def lab_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lab_value_summary(_load(spark, folder))


def chart_item_counts_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.chart_item_counts_per_patient(_load(spark, folder))


def icu_medication_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.icu_medication_exposure(_load(spark, folder))


# -- clinical studies -----------------------------------------------------------------

def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return studies.patient_timeline(_load(spark, folder))


def icu_first_day_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return studies.icu_first_day_measurements(_load(spark, folder))


def readmissions_within_30_days(spark: SparkSession, folder: str) -> DataFrame:
    return studies.readmissions_within_30_days(_load(spark, folder))


def antibiogram(spark: SparkSession, folder: str) -> DataFrame:
    return studies.antibiogram(_load(spark, folder))


def icu_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    return studies.icu_hourly_series(_load(spark, folder))


def medication_eras(spark: SparkSession, folder: str) -> DataFrame:
    return studies.medication_eras(_load(spark, folder))


def code_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return studies.code_catalog(_load(spark, folder))
