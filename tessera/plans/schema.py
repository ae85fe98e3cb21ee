"""The 34 output tables: column order, declared widths, keys and link policies.

Every column is a string. ``width`` is the declared ``varchar`` width, ``None``
meaning unlimited text. Main tables have primary key ``id``; the five child
tables have no key, and their link to the parent row is NOT NULL.

A link is either ``repair`` (a well-formed id that is not among the parent's
loaded ids becomes NULL) or ``strict`` (a missing parent blocks publication).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    width: int | None = None
    primary_key: bool = False
    not_null: bool = False
    references: str | None = None
    policy: str | None = None  # "repair" or "strict" when ``references`` is set

    @property
    def required(self) -> bool:
        return self.primary_key or self.not_null

    @property
    def data_type(self) -> str:
        return f"varchar({self.width})" if self.width else "text"


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    parent: str | None = None  # for child tables: the main table they explode from
    description: str = ""
    column_names: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "column_names", tuple(c.name for c in self.columns))

    @property
    def is_child(self) -> bool:
        return self.parent is not None

    def spark_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, T.StringType(), nullable=not c.required,
                          metadata={"width": c.width} if c.width else {})
            for c in self.columns
        ])


def _id() -> Column:
    return Column("id", 64, primary_key=True)


def _repair(name: str, parent: str) -> Column:
    return Column(name, 64, references=parent, policy="repair")


def _strict(name: str, parent: str, not_null: bool = False) -> Column:
    return Column(name, 64, not_null=not_null, references=parent, policy="strict")


def _c(name: str, width: int | None = None) -> Column:
    return Column(name, width)


def _t(name: str, *columns: Column, parent: str | None = None, description: str = "") -> Table:
    return Table(name, tuple(columns), parent, description)


TABLES: tuple[Table, ...] = (
    _t("organization", _id(), _c("name"),
       description="Care organizations (hospital sites)."),
    _t("location", _id(), _c("name"), _strict("managing_organization_id", "organization"),
       description="Wards and units, each managed by an organization."),
    _t("patient", _id(), _c("gender", 20), _c("birth_date", 20), _c("name"), _c("identifier"),
       _c("marital_status_coding"), _c("race"), _c("ethnicity"), _c("birthsex"),
       _strict("managing_organization_id", "organization"),
       description="Patients with demographics from the Patient feed."),
    _t("encounter", _id(), _strict("patient_id", "patient"), _strict("organization_id", "organization"),
       _c("status", 50), _c("class_code", 50), _c("start_date", 30), _c("end_date", 30),
       _c("priority_code", 50), _c("service_type_code", 50), _c("admit_source_code"),
       _c("discharge_disposition_code"), _c("identifier"),
       description="Hospital admissions."),
    _t("encounter_location", _strict("encounter_id", "encounter", not_null=True),
       _strict("location_id", "location"), _c("start_date", 30), _c("end_date", 30),
       parent="encounter", description="Location stays of each hospital admission."),
    _t("encounter_ed", _id(), _strict("encounter_id", "encounter"), _strict("patient_id", "patient"),
       _strict("organization_id", "organization"), _c("status", 50), _c("class_code", 50),
       _c("start_date", 30), _c("end_date", 30), _c("admit_source_code"),
       _c("discharge_disposition_code"), _c("identifier"),
       description="Emergency-department stays."),
    _t("encounter_icu", _id(), _strict("encounter_id", "encounter"), _strict("patient_id", "patient"),
       _c("status", 50), _c("class_code", 50), _c("start_date", 30), _c("end_date", 30), _c("identifier"),
       description="Intensive-care stays."),
    _t("encounter_icu_location", _strict("encounter_icu_id", "encounter_icu", not_null=True),
       _strict("location_id", "location"), _c("start_date", 30), _c("end_date", 30),
       parent="encounter_icu", description="Location segments of each ICU stay."),
    _t("medication", _id(), _c("code", 100), _c("status", 50), _c("ndc"), _c("formulary_drug_cd"), _c("name"),
       description="Medication catalog."),
    _t("medication_mix", _id(), _c("status", 50), _c("identifier"),
       description="Mixtures of catalog medications."),
    _t("medication_mix_ingredient", _strict("medication_mix_id", "medication_mix", not_null=True),
       _strict("medication_id", "medication", not_null=True),
       parent="medication_mix", description="Ingredients of each mixture."),
    _t("medication_request", _id(), _strict("patient_id", "patient"), _strict("encounter_id", "encounter"),
       _repair("medication_id", "medication"), _c("intent", 50), _c("status", 50), _c("authored_on", 40),
       _c("identifier"), _c("validity_start", 40), _c("validity_end", 40), _c("dosage_text"),
       _c("route_code", 50), _c("frequency_code", 50), _c("dose_value", 50), _c("dose_unit", 50),
       description="Medication orders."),
    _t("specimen", _id(), _repair("patient_id", "patient"), _c("specimen_type_code", 100),
       _c("specimen_type_display"), _c("collected_at", 40), _c("identifier"),
       description="Collected specimens."),
    _t("condition", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("condition_code", 100), _c("condition_code_display"), _c("category_code", 100), _c("category_display"),
       description="Hospital diagnoses."),
    _t("condition_ed", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("condition_code", 100), _c("condition_code_display"), _c("category_code", 100), _c("category_display"),
       description="Emergency-department diagnoses."),
    _t("procedure", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("procedure_code", 100), _c("procedure_code_display"), _c("performed_at", 40),
       description="Hospital procedures."),
    _t("procedure_ed", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("procedure_code", 100), _c("procedure_code_display"), _c("performed_at", 40),
       description="Emergency-department procedures."),
    _t("procedure_icu", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("procedure_code", 100), _c("procedure_code_display"), _c("category_code", 100),
       _c("performed_start", 40), _c("performed_end", 40),
       description="ICU procedures with their performed period."),
    _t("observation_labevents", _id(), _repair("patient_id", "patient"), _repair("specimen_id", "specimen"),
       _c("status", 50), _c("observation_code", 100), _c("observation_code_display"), _c("category_code", 100),
       _c("category_display"), _c("effective_at", 40), _c("issued_at", 40), _c("identifier"), _c("value", 100),
       _c("value_unit"), _c("value_code", 100), _c("reference_low_value", 100), _c("reference_low_unit"),
       _c("reference_high_value", 100), _c("reference_high_unit"), _c("lab_priority"), _c("note"),
       description="Laboratory results."),
    _t("observation_micro_test", _id(), _repair("patient_id", "patient"), _repair("specimen_id", "specimen"),
       _repair("encounter_id", "encounter"), _c("status", 50), _c("observation_code", 100),
       _c("observation_code_display"), _c("category_code", 100), _c("category_display"), _c("effective_at", 40),
       _c("value_string"), _c("value_code", 100), _c("value_code_display"),
       description="Microbiology tests."),
    _t("observation_micro_org", _id(), _repair("patient_id", "patient"),
       _repair("derived_from_observation_micro_test_id", "observation_micro_test"), _c("status", 50),
       _c("organism_code", 100), _c("organism_code_display"), _c("category_code", 100), _c("category_display"),
       _c("effective_at", 40), _c("value_string"),
       description="Organisms grown by microbiology tests."),
    _t("observation_micro_org_has_member", _strict("observation_micro_org_id", "observation_micro_org", not_null=True),
       Column("member_observation_id", 64, not_null=True),
       parent="observation_micro_org", description="Member observations of each organism result."),
    _t("observation_micro_susc", _id(), _repair("patient_id", "patient"),
       _repair("derived_from_observation_micro_org_id", "observation_micro_org"), _c("status", 50),
       _c("antibiotic_code", 100), _c("antibiotic_code_display"), _c("category_code", 100), _c("category_display"),
       _c("effective_at", 40), _c("identifier"), _c("interpretation_code", 100), _c("interpretation_display"),
       _c("dilution_value", 100), _c("dilution_comparator", 10), _c("note"),
       description="Antibiotic susceptibility results."),
    _t("observation_chartevents", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("observation_code", 100), _c("observation_code_display"), _c("category_code", 100),
       _c("issued_at", 40), _c("effective_at", 40), _c("value", 100), _c("value_unit"), _c("value_code", 100),
       _c("value_string"),
       description="Charted ICU observations."),
    _t("observation_datetimeevents", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("observation_code", 100), _c("observation_code_display"), _c("category_code", 100),
       _c("issued_at", 40), _c("effective_at", 40), _c("value_datetime", 40),
       description="Charted ICU date-time events."),
    _t("observation_outputevents", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("observation_code", 100), _c("observation_code_display"), _c("category_code", 100),
       _c("issued_at", 40), _c("effective_at", 40), _c("value", 100), _c("value_unit"), _c("value_code", 100),
       description="Charted ICU output events."),
    _t("observation_ed", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _repair("procedure_id", "procedure"), _c("status", 50), _c("observation_code", 100),
       _c("observation_code_display"), _c("category_code", 100), _c("category_display"), _c("effective_at", 40),
       _c("value_string"), _c("data_absent_reason_code", 100), _c("data_absent_reason_display"),
       description="Emergency-department observations."),
    _t("observation_vital_signs_ed", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _repair("procedure_id", "procedure"), _c("status", 50), _c("observation_code", 100),
       _c("observation_code_display"), _c("category_code", 100), _c("category_display"), _c("effective_at", 40),
       _c("value", 100), _c("value_unit"), _c("value_code", 100),
       description="Emergency-department vital signs."),
    _t("observation_vital_signs_ed_component",
       _strict("observation_vital_signs_ed_id", "observation_vital_signs_ed", not_null=True),
       _c("component_code", 100), _c("component_code_display"), _c("value", 100), _c("value_unit"),
       _c("value_code", 100),
       parent="observation_vital_signs_ed", description="Components of each vital-sign observation."),
    _t("medication_dispense", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _repair("medication_request_id", "medication_request"), _c("status", 50), _c("identifier"),
       _c("medication_code", 100), _c("route_code", 50), _c("frequency_code", 50),
       description="Pharmacy dispenses."),
    _t("medication_dispense_ed", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("when_handed_over", 40), _c("medication_text"), _c("medication_code", 100),
       description="Emergency-department dispenses."),
    _t("medication_administration", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _repair("medication_request_id", "medication_request"), _c("status", 50), _c("effective_at", 40),
       _c("medication_code", 100), _c("dosage_text"), _c("dose_value", 100), _c("dose_unit"),
       _c("dose_code", 100), _c("method_code", 100),
       description="Medication administrations."),
    _t("medication_administration_icu", _id(), _repair("patient_id", "patient"),
       _repair("encounter_id", "encounter"), _c("status", 50), _c("effective_at", 40), _c("category_code", 100),
       _c("medication_code", 100), _c("medication_code_display"), _c("dose_value", 100), _c("dose_unit"),
       _c("dose_code", 100), _c("method_code", 100),
       description="ICU medication administrations."),
    _t("medication_statement_ed", _id(), _repair("patient_id", "patient"), _repair("encounter_id", "encounter"),
       _c("status", 50), _c("date_asserted", 40), _c("medication_text"), _c("medication_code", 100),
       _c("medication_code_display"),
       description="Emergency-department medication statements."),
)

TABLE_BY_NAME: dict[str, Table] = {t.name: t for t in TABLES}
TABLE_NAMES: tuple[str, ...] = tuple(t.name for t in TABLES)
MAIN_TABLES: tuple[str, ...] = tuple(t.name for t in TABLES if not t.is_child)
CHILD_TABLES: tuple[str, ...] = tuple(t.name for t in TABLES if t.is_child)
