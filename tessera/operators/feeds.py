"""Declarative mappings from FHIR resources to the rows of the 34 output tables.

One function per feed takes the parsed resource (a VARIANT column) and returns
a :class:`Mapping`: the table's columns after ``id``, each an
:class:`~tessera.functions.nested.Extract` of value and error, plus the child
lists that explode into child tables. Everything is a Spark column expression;
nothing runs row by row in Python.

A record's error is the first non-NULL error in column order, with the child
lists last, after the envelope checks (object, ``resourceType``, ``id``).
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field
from typing import Callable

from tessera.functions import sql as F
from tessera.functions.sql import E as Column

from tessera.functions.nested import (
    BAD_EXTENSION,
    BAD_SHAPE,
    MISSING_ID,
    WRONG_RESOURCE_TYPE,
    Extract,
    closed,
    concept,
    concept_list,
    fail,
    first_coding,
    first_ref,
    identifier_pick,
    mapping_text,
    ok,
    ref,
    required_ref,
    strict_list,
    strict_object,
    usually,
    walk,
)
from tessera.functions.values import (
    as_array,
    field,
    first_of,
    is_absent,
    is_array,
    is_object,
    plain_scalar,
    plain_text,
    raw_string,
    scalar_text,
    text,
)

# Extension URLs the mappings read: the US Core race, ethnicity and birth-sex
# profiles, and the lab-priority and dilution-details profiles of the export.
US_CORE = "http://hl7.org/fhir/us/core/StructureDefinition/"
EXPORT_PROFILES = "http://mimic.mit.edu/fhir/mimic/StructureDefinition/"
RACE_URL = US_CORE + "us-core-race"
ETHNICITY_URL = US_CORE + "us-core-ethnicity"
BIRTHSEX_URL = US_CORE + "us-core-birthsex"
LAB_PRIORITY_URL = EXPORT_PROFILES + "lab-priority"
DILUTION_URL = EXPORT_PROFILES + "dilution-details"


@dataclass(frozen=True)
class Child:
    """A child list: its table, the item rows (array of structs) and the list's error."""

    table: str
    items: Column  # array of item structs, each with an ``_error`` field
    error: Column  # error of the container itself (wrong shape)
    keep_any: tuple[str, ...] = ()  # when set, only items with one of these fields non-NULL become rows


@dataclass(frozen=True)
class Mapping:
    columns: list[tuple[str, Extract]]
    children: list[Child] = dc_field(default_factory=list)


# --------------------------------------------------------------------------
# Small building blocks
# --------------------------------------------------------------------------

def path(x: Column, *keys: str) -> Column:
    """Lenient path: each step reads a field of an object, NULL otherwise."""
    for k in keys:
        x = field(x, k)
    return x


def item_path(x: Column, *keys: str | int) -> Column:
    """The value at ``keys`` in a list's first item; numbers are places in lists."""
    return F.try_variant_get(x, "$[0]" + "".join(f"[{k}]" if isinstance(k, int) else f"['{k}']" for k in keys), "variant")


def T(x: Column) -> Extract:
    """Trimmed text; a list gives its first non-blank item."""
    return ok(text(x))


def N(x: Column) -> Extract:
    """Text or number rendered as text (quantity values)."""
    return ok(scalar_text(x))


def within(obj: Column, key: str, numeric: bool = False) -> Extract:
    """``obj!.key``: ``obj`` must be an object when present."""
    v = field(obj, key)
    return Extract(scalar_text(v) if numeric else text(v), strict_object(obj))


def strict_child(parent: Column, key: str) -> tuple[Column, Column]:
    """``parent!.key!``: the child object and the first shape error on the way."""
    child = F.when(is_object(parent), field(parent, key))
    return child, F.coalesce(strict_object(parent), strict_object(child))


def codes(x: Column, key: str = "code") -> Extract:
    """C/D of a concept that must be an object when present."""
    return concept(x, key, strict=True)


def lenient_code(x: Column, key: str = "code") -> Extract:
    """C/D of a concept; a non-object concept gives NULL."""
    return concept(x, key, strict=False)


def identifier(r: Column) -> Extract:
    """First non-blank ``identifier[].value`` (lenient list)."""
    return ok(mapping_text(field(r, "identifier"), "value"))


def object_or_list(x: Column) -> Column:
    """Items of ``x[~?]``: a lone object counts as a one-item list."""
    return F.when(is_object(x), F.array(x)).otherwise(as_array(x))


def loose_text(x: Column, key: str) -> Extract:
    """``x[~?].key``: x must be an object or a list; non-object items are skipped."""
    items = object_or_list(x)
    value = first_of(items, lambda i: F.when(is_object(i), text(field(i, key))))
    error = F.when(~is_absent(x) & ~is_object(x) & ~is_array(x), fail(BAD_SHAPE))
    return Extract(F.when(error.isNull(), value), error)


@closed
def walk_list(x: Column, visit: Callable[[Column], Extract], lone_object: bool = False) -> Extract:
    """Per-column walk of ``x[!]`` (or ``x[~]``): every visited item must be an
    object, and the first item with a value or an error decides."""

    def step(item: Column) -> Extract:
        return visit(item).then(lambda v, e: (
            F.when(is_object(item), v),
            F.when(~is_object(item), fail(BAD_SHAPE)).otherwise(e),
        ))

    items = object_or_list(x) if lone_object else as_array(x)
    listed = walk(items, step)
    shape = F.when(~is_absent(x) & ~is_array(x) & ~(F.lit(lone_object) & is_object(x)), fail(BAD_SHAPE))
    return listed.then(lambda v, e: (F.when(shape.isNull(), v), F.coalesce(shape, e)))


def nested_codes(x: Column, key: str) -> Extract:
    """C/D inside a walk, for a concept that must be an object."""
    return concept(x, key, strict=True)


# --------------------------------------------------------------------------
# Extensions
# --------------------------------------------------------------------------

def _matched_extension(ext: Column, url: str) -> Column:
    """First extension item whose ``url`` is exactly ``url`` (lenient list)."""
    return first_of(as_array(ext), lambda i: F.when(raw_string(field(i, "url")) == F.lit(url), i))


def extension_text(ext: Column, url: str) -> Extract:
    """Race/ethnicity text: the nested ``text`` extension's valueString."""
    matched = _matched_extension(ext, url)
    value = first_of(
        as_array(field(matched, "extension")),
        lambda n: F.when(raw_string(field(n, "url")) == F.lit("text"), plain_text(field(n, "valueString"))),
    )
    error = F.when(matched.isNotNull() & value.isNull(), fail(BAD_EXTENSION))
    return Extract(value, error)


def extension_code(ext: Column, url: str) -> Extract:
    """Birth sex: the matched extension's valueCode."""
    matched = _matched_extension(ext, url)
    value = plain_text(field(matched, "valueCode"))
    error = F.when(matched.isNotNull() & value.isNull(), fail(BAD_EXTENSION))
    return Extract(value, error)


def lab_priority(ext: Column) -> Extract:
    """First non-blank valueString among items whose trimmed url is the lab-priority URL."""
    value = first_of(
        as_array(ext),
        lambda i: F.when(text(field(i, "url")) == F.lit(LAB_PRIORITY_URL), text(field(i, "valueString"))),
    )
    error = F.when(~is_absent(ext) & ~is_array(ext), fail(BAD_EXTENSION))
    return Extract(F.when(error.isNull(), value), error)


@closed
def dilution(ext: Column, key: str, numeric: bool) -> Extract:
    """A value of the first dilution-details extension item."""

    def matches(item: Column) -> Column:
        return F.coalesce(text(field(item, "url")) == F.lit(DILUTION_URL), F.lit(False))

    def step(item: Column) -> Extract:
        qty = field(item, "valueQuantity")
        v = scalar_text(field(qty, key)) if numeric else text(field(qty, key))
        return Extract(
            F.when(matches(item) & is_object(qty), v),
            F.when(~is_object(item), fail(BAD_EXTENSION)).when(matches(item) & ~is_object(qty), fail(BAD_EXTENSION)),
        )

    listed = walk(as_array(ext), step, stop=lambda item, p: ~is_object(item) | matches(item))
    shape = F.when(~is_absent(ext) & ~is_array(ext), fail(BAD_EXTENSION))
    return listed.then(lambda v, e: (F.when(shape.isNull(), v), F.coalesce(shape, e)))


# --------------------------------------------------------------------------
# Dosage helpers
# --------------------------------------------------------------------------

def _dosage_route(instruction: Column) -> Extract:
    return nested_codes(field(instruction, "route"), "code")


def _dosage_frequency(instruction: Column) -> Extract:
    timing_code, err = strict_child(field(instruction, "timing"), "code")
    inner = nested_codes(timing_code, "code")
    return Extract(inner.value, F.coalesce(err, inner.error))


def _route_and_frequency(dosage: Column) -> list[tuple[str, Extract]]:
    return [
        ("route_code", usually(first_coding(item_path(dosage, "route"), "code"), walk_list(dosage, _dosage_route))),
        ("frequency_code", usually(first_coding(item_path(dosage, "timing", "code"), "code"), walk_list(dosage, _dosage_frequency))),
    ]


def _dose_quantity(instruction: Column, key: str) -> Extract:
    """First usable ``doseAndRate[!].doseQuantity!.<key>`` (numbers as text)."""
    dar = field(instruction, "doseAndRate")

    def step(entry: Column) -> Extract:
        dq = field(entry, "doseQuantity")
        return Extract(
            F.when(is_object(entry) & is_object(dq), scalar_text(field(dq, key))),
            F.when(~is_object(entry), fail(BAD_SHAPE)).when(~is_absent(dq) & ~is_object(dq), fail(BAD_SHAPE)),
        )

    listed = walk(as_array(dar), step)
    shape = F.when(~is_absent(dar) & ~is_array(dar), fail(BAD_SHAPE))
    return listed.then(lambda v, e: (F.when(shape.isNull(), v), F.coalesce(shape, e)))


def _period(x: Column, key: str, strict: bool) -> Extract:
    if strict:
        return within(x, key)
    return T(path(x, key))


# --------------------------------------------------------------------------
# Child lists
# --------------------------------------------------------------------------

def _child(table: str, items: Column, item: Callable[[Column], tuple[list[Column], Column]],
           shape_error: Column, keep_any: tuple[str, ...] = ()) -> Child:
    """Build a child list: ``item`` returns the child columns and the item's error."""

    def as_struct(i: Column) -> Column:
        cols, err = item(i)
        return F.struct(*cols, err.alias("_error"))

    return Child(table, F.transform(items, as_struct), shape_error, keep_any)


def _stay_item(strict_period: bool) -> Callable[[Column], tuple[list[Column], Column]]:
    def item(i: Column) -> tuple[list[Column], Column]:
        loc = required_ref(field(i, "location"), "Location")
        period = field(i, "period")
        start = _period(period, "start", strict_period)
        end = _period(period, "end", strict_period)
        err = F.when(~is_object(i), fail(BAD_SHAPE)).otherwise(F.coalesce(loc.error, start.error))
        return [loc.value.alias("location_id"), start.value.alias("start_date"), end.value.alias("end_date")], err
    return item


def _locations(r: Column, table: str, strict_period: bool) -> Child:
    loc = field(r, "location")
    return _child(table, as_array(loc), _stay_item(strict_period), strict_list(loc))


# --------------------------------------------------------------------------
# The 29 feeds
# --------------------------------------------------------------------------

def _pat(r: Column) -> Extract:
    return ref(field(r, "subject"), "Patient")


def _enc(r: Column, key: str = "encounter") -> Extract:
    return ref(field(r, key), "Encounter")


def organization(r: Column) -> Mapping:
    return Mapping([("name", T(field(r, "name")))])


def location(r: Column) -> Mapping:
    return Mapping([
        ("name", T(field(r, "name"))),
        ("managing_organization_id", ref(field(r, "managingOrganization"), "Organization")),
    ])


def patient(r: Column) -> Mapping:
    ext = field(r, "extension")
    return Mapping([
        ("gender", T(field(r, "gender"))),
        ("birth_date", T(field(r, "birthDate"))),
        ("name", ok(mapping_text(field(r, "name"), "family"))),
        ("identifier", identifier(r)),
        ("marital_status_coding", lenient_code(field(r, "maritalStatus"))),
        ("race", extension_text(ext, RACE_URL)),
        ("ethnicity", extension_text(ext, ETHNICITY_URL)),
        ("birthsex", extension_code(ext, BIRTHSEX_URL)),
        ("managing_organization_id", ref(field(r, "managingOrganization"), "Organization")),
    ])


def _hospitalization_code(r: Column, key: str) -> Extract:
    return codes(path(field(r, "hospitalization"), key))


def encounter(r: Column) -> Mapping:
    return Mapping(
        [
            ("patient_id", _pat(r)),
            ("organization_id", ref(field(r, "serviceProvider"), "Organization")),
            ("status", T(field(r, "status"))),
            ("class_code", T(path(r, "class", "code"))),
            ("start_date", T(path(r, "period", "start"))),
            ("end_date", T(path(r, "period", "end"))),
            ("priority_code", lenient_code(field(r, "priority"))),
            ("service_type_code", lenient_code(field(r, "serviceType"))),
            ("admit_source_code", _hospitalization_code(r, "admitSource")),
            ("discharge_disposition_code", _hospitalization_code(r, "dischargeDisposition")),
            ("identifier", identifier(r)),
        ],
        [_locations(r, "encounter_location", strict_period=False)],
    )


def encounter_ed(r: Column) -> Mapping:
    return Mapping([
        ("encounter_id", _enc(r, "partOf")),
        ("patient_id", _pat(r)),
        ("organization_id", ref(field(r, "serviceProvider"), "Organization")),
        ("status", T(field(r, "status"))),
        ("class_code", T(path(r, "class", "code"))),
        ("start_date", T(path(r, "period", "start"))),
        ("end_date", T(path(r, "period", "end"))),
        ("admit_source_code", _hospitalization_code(r, "admitSource")),
        ("discharge_disposition_code", _hospitalization_code(r, "dischargeDisposition")),
        ("identifier", identifier(r)),
    ])


def encounter_icu(r: Column) -> Mapping:
    period = field(r, "period")
    return Mapping(
        [
            ("encounter_id", _enc(r, "partOf")),
            ("patient_id", _pat(r)),
            ("status", T(field(r, "status"))),
            ("class_code", T(path(r, "class", "code"))),
            ("start_date", within(period, "start")),
            ("end_date", within(period, "end")),
            ("identifier", identifier(r)),
        ],
        [_locations(r, "encounter_icu_location", strict_period=True)],
    )


def medication(r: Column) -> Mapping:
    ids = field(r, "identifier")
    return Mapping([
        ("code", lenient_code(field(r, "code"))),
        ("status", T(field(r, "status"))),
        ("ndc", ok(identifier_pick(ids, "mimic-medication-ndc", fallback=False))),
        ("formulary_drug_cd", ok(identifier_pick(ids, "mimic-medication-formulary-drug-cd", fallback=False))),
        ("name", ok(identifier_pick(ids, "mimic-medication-name", fallback=False))),
    ])


def medication_mix(r: Column) -> Mapping:
    ingredient = field(r, "ingredient")

    def item(i: Column) -> tuple[list[Column], Column]:
        med = required_ref(field(i, "itemReference"), "Medication")
        err = F.when(~is_object(i), fail(BAD_SHAPE)).otherwise(med.error)
        return [med.value.alias("medication_id")], err

    child = _child("medication_mix_ingredient", as_array(ingredient), item, strict_list(ingredient))
    return Mapping(
        [
            ("status", T(field(r, "status"))),
            ("identifier", ok(identifier_pick(field(r, "identifier"), "medication-mix", fallback=True))),
        ],
        [child],
    )


def medication_request(r: Column) -> Mapping:
    validity, validity_err = strict_child(field(r, "dispenseRequest"), "validityPeriod")
    dosage = field(r, "dosageInstruction")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("medication_id", ref(field(r, "medicationReference"), "Medication")),
        ("intent", T(field(r, "intent"))),
        ("status", T(field(r, "status"))),
        ("authored_on", T(field(r, "authoredOn"))),
        ("identifier", ok(identifier_pick(field(r, "identifier"), "medication-request", fallback=True))),
        ("validity_start", Extract(text(field(validity, "start")), validity_err)),
        ("validity_end", Extract(text(field(validity, "end")), validity_err)),
        ("dosage_text", usually(plain_text(item_path(dosage, "text")), walk_list(dosage, lambda i: T(field(i, "text"))))),
        *_route_and_frequency(dosage),
        *((f"dose_{key}", usually(plain_scalar(item_path(dosage, "doseAndRate", 0, "doseQuantity", key)),
                                  walk_list(dosage, lambda i, key=key: _dose_quantity(i, key)))) for key in ("value", "unit")),
    ])


def specimen(r: Column) -> Mapping:
    return Mapping([
        ("patient_id", _pat(r)),
        ("specimen_type_code", codes(field(r, "type"), "code")),
        ("specimen_type_display", codes(field(r, "type"), "display")),
        ("collected_at", within(field(r, "collection"), "collectedDateTime")),
        ("identifier", identifier(r)),
    ])


def condition(r: Column) -> Mapping:
    category = field(r, "category")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("condition_code", codes(field(r, "code"), "code")),
        ("condition_code_display", codes(field(r, "code"), "display")),
        ("category_code", concept_list(category, "code", lone_object=False)),
        ("category_display", concept_list(category, "display", lone_object=False)),
    ])


def procedure(r: Column) -> Mapping:
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("status", T(field(r, "status"))),
        ("procedure_code", codes(field(r, "code"), "code")),
        ("procedure_code_display", codes(field(r, "code"), "display")),
        ("performed_at", T(field(r, "performedDateTime"))),
    ])


def procedure_icu(r: Column) -> Mapping:
    period = field(r, "performedPeriod")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("status", T(field(r, "status"))),
        ("procedure_code", codes(field(r, "code"), "code")),
        ("procedure_code_display", codes(field(r, "code"), "display")),
        ("category_code", concept_list(field(r, "category"), "code", lone_object=True)),
        ("performed_start", within(period, "start")),
        ("performed_end", within(period, "end")),
    ])


def _observation_code(r: Column, prefix: str) -> list[tuple[str, Extract]]:
    return [
        (f"{prefix}_code", codes(field(r, "code"), "code")),
        (f"{prefix}_code_display", codes(field(r, "code"), "display")),
    ]


def _category(r: Column, display: bool) -> list[tuple[str, Extract]]:
    category = field(r, "category")
    out = [("category_code", concept_list(category, "code", lone_object=True))]
    if display:
        out.append(("category_display", concept_list(category, "display", lone_object=True)))
    return out


def _quantity(r: Column, numeric_unit: bool = False, numeric_code: bool = False) -> list[tuple[str, Extract]]:
    qty = field(r, "valueQuantity")
    return [
        ("value", within(qty, "value", numeric=True)),
        ("value_unit", within(qty, "unit", numeric=numeric_unit)),
        ("value_code", within(qty, "code", numeric=numeric_code)),
    ]


def _range_bound(r: Column, bound: str, key: str) -> Extract:
    def visit(item: Column) -> Extract:
        b = field(item, bound)
        return Extract(scalar_text(field(b, key)), strict_object(b))

    ranges = field(r, "referenceRange")
    return usually(plain_scalar(item_path(ranges, bound, key)), walk_list(ranges, visit, lone_object=True))


def observation_labevents(r: Column) -> Mapping:
    return Mapping([
        ("patient_id", _pat(r)),
        ("specimen_id", ref(field(r, "specimen"), "Specimen")),
        ("status", T(field(r, "status"))),
        *_observation_code(r, "observation"),
        *_category(r, display=True),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        ("issued_at", T(field(r, "issued"))),
        ("identifier", loose_text(field(r, "identifier"), "value")),
        *_quantity(r, numeric_unit=True, numeric_code=True),
        ("reference_low_value", _range_bound(r, "low", "value")),
        ("reference_low_unit", _range_bound(r, "low", "unit")),
        ("reference_high_value", _range_bound(r, "high", "value")),
        ("reference_high_unit", _range_bound(r, "high", "unit")),
        ("lab_priority", lab_priority(field(r, "extension"))),
        ("note", loose_text(field(r, "note"), "text")),
    ])


def observation_micro_test(r: Column) -> Mapping:
    vcc = field(r, "valueCodeableConcept")
    return Mapping([
        ("patient_id", _pat(r)),
        ("specimen_id", ref(field(r, "specimen"), "Specimen")),
        ("encounter_id", _enc(r)),
        ("status", T(field(r, "status"))),
        *_observation_code(r, "observation"),
        *_category(r, display=True),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        ("value_string", T(field(r, "valueString"))),
        ("value_code", codes(vcc, "code")),
        ("value_code_display", codes(vcc, "display")),
    ])


def observation_micro_org(r: Column) -> Mapping:
    members = field(r, "hasMember")

    def item(i: Column) -> tuple[list[Column], Column]:
        member = required_ref(i, "Observation")
        return [member.value.alias("member_observation_id")], member.error

    shape = F.when(~is_absent(members) & ~is_array(members) & ~is_object(members), fail(BAD_SHAPE))
    child = _child("observation_micro_org_has_member", object_or_list(members), item, shape)
    return Mapping(
        [
            ("patient_id", _pat(r)),
            ("derived_from_observation_micro_test_id", first_ref(field(r, "derivedFrom"), "Observation")),
            ("status", T(field(r, "status"))),
            *_observation_code(r, "organism"),
            *_category(r, display=True),
            ("effective_at", T(field(r, "effectiveDateTime"))),
            ("value_string", T(field(r, "valueString"))),
        ],
        [child],
    )


def observation_micro_susc(r: Column) -> Mapping:
    vcc = field(r, "valueCodeableConcept")
    ext = field(r, "extension")
    return Mapping([
        ("patient_id", _pat(r)),
        ("derived_from_observation_micro_org_id", first_ref(field(r, "derivedFrom"), "Observation")),
        ("status", T(field(r, "status"))),
        *_observation_code(r, "antibiotic"),
        *_category(r, display=True),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        ("identifier", loose_text(field(r, "identifier"), "value")),
        ("interpretation_code", codes(vcc, "code")),
        ("interpretation_display", codes(vcc, "display")),
        ("dilution_value", dilution(ext, "value", numeric=True)),
        ("dilution_comparator", dilution(ext, "comparator", numeric=False)),
        ("note", loose_text(field(r, "note"), "text")),
    ])


def observation_chartevents(r: Column) -> Mapping:
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("status", T(field(r, "status"))),
        *_observation_code(r, "observation"),
        *_category(r, display=False),
        ("issued_at", T(field(r, "issued"))),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        *_quantity(r),
        ("value_string", T(field(r, "valueString"))),
    ])


def observation_datetimeevents(r: Column) -> Mapping:
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("status", T(field(r, "status"))),
        *_observation_code(r, "observation"),
        *_category(r, display=False),
        ("issued_at", T(field(r, "issued"))),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        ("value_datetime", T(field(r, "valueDateTime"))),
    ])


def observation_outputevents(r: Column) -> Mapping:
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("status", T(field(r, "status"))),
        *_observation_code(r, "observation"),
        *_category(r, display=False),
        ("issued_at", T(field(r, "issued"))),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        *_quantity(r),
    ])


def observation_ed(r: Column) -> Mapping:
    dar = field(r, "dataAbsentReason")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r)),
        ("procedure_id", first_ref(field(r, "partOf"), "Procedure")),
        ("status", T(field(r, "status"))),
        *_observation_code(r, "observation"),
        *_category(r, display=True),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        ("value_string", T(field(r, "valueString"))),
        ("data_absent_reason_code", codes(dar, "code")),
        ("data_absent_reason_display", codes(dar, "display")),
    ])


_COMPONENT_VALUES = ("component_code", "component_code_display", "value", "value_unit", "value_code")


def observation_vital_signs_ed(r: Column) -> Mapping:
    components = field(r, "component")

    def item(i: Column) -> tuple[list[Column], Column]:
        code = field(i, "code")
        qty = field(i, "valueQuantity")
        parts = [
            codes(code, "code"), codes(code, "display"),
            within(qty, "value", numeric=True), within(qty, "unit"), within(qty, "code"),
        ]
        err = F.when(~is_object(i), fail(BAD_SHAPE)).otherwise(F.coalesce(*[p.error for p in parts]))
        return [p.value.alias(n) for p, n in zip(parts, _COMPONENT_VALUES)], err

    shape = F.when(~is_absent(components) & ~is_array(components) & ~is_object(components), fail(BAD_SHAPE))
    child = _child("observation_vital_signs_ed_component", object_or_list(components), item, shape,
                   keep_any=_COMPONENT_VALUES)
    return Mapping(
        [
            ("patient_id", _pat(r)),
            ("encounter_id", _enc(r)),
            ("procedure_id", first_ref(field(r, "partOf"), "Procedure")),
            ("status", T(field(r, "status"))),
            *_observation_code(r, "observation"),
            *_category(r, display=True),
            ("effective_at", T(field(r, "effectiveDateTime"))),
            *_quantity(r),
        ],
        [child],
    )


def medication_dispense(r: Column) -> Mapping:
    dosage = field(r, "dosageInstruction")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r, "context")),
        ("medication_request_id", first_ref(field(r, "authorizingPrescription"), "MedicationRequest",
                                            lone_as_list=True)),
        ("status", T(field(r, "status"))),
        ("identifier", identifier(r)),
        ("medication_code", codes(field(r, "medicationCodeableConcept"), "code")),
        *_route_and_frequency(dosage),
    ])


def medication_dispense_ed(r: Column) -> Mapping:
    med = field(r, "medicationCodeableConcept")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r, "context")),
        ("status", T(field(r, "status"))),
        ("when_handed_over", T(field(r, "whenHandedOver"))),
        ("medication_text", within(med, "text")),
        ("medication_code", codes(med, "code")),
    ])


def _dose(r: Column) -> list[tuple[str, Extract]]:
    dosage = field(r, "dosage")
    dose, dose_err = strict_child(dosage, "dose")
    method, method_err = strict_child(dosage, "method")
    method_code = nested_codes(method, "code")
    return [
        ("dose_value", Extract(scalar_text(field(dose, "value")), dose_err)),
        ("dose_unit", Extract(text(field(dose, "unit")), dose_err)),
        ("dose_code", Extract(text(field(dose, "code")), dose_err)),
        ("method_code", Extract(method_code.value, F.coalesce(strict_object(dosage), method_code.error))),
    ]


def medication_administration(r: Column) -> Mapping:
    dosage = field(r, "dosage")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r, "context")),
        ("medication_request_id", ref(field(r, "request"), "MedicationRequest")),
        ("status", T(field(r, "status"))),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        ("medication_code", codes(field(r, "medicationCodeableConcept"), "code")),
        ("dosage_text", within(dosage, "text")),
        *_dose(r),
    ])


def medication_administration_icu(r: Column) -> Mapping:
    med = field(r, "medicationCodeableConcept")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r, "context")),
        ("status", T(field(r, "status"))),
        ("effective_at", T(field(r, "effectiveDateTime"))),
        *_category(r, display=False),
        ("medication_code", codes(med, "code")),
        ("medication_code_display", codes(med, "display")),
        *_dose(r),
    ])


def medication_statement_ed(r: Column) -> Mapping:
    med = field(r, "medicationCodeableConcept")
    return Mapping([
        ("patient_id", _pat(r)),
        ("encounter_id", _enc(r, "context")),
        ("status", T(field(r, "status"))),
        ("date_asserted", T(field(r, "dateAsserted"))),
        ("medication_text", within(med, "text")),
        ("medication_code", codes(med, "code")),
        ("medication_code_display", codes(med, "display")),
    ])


# Feed name -> mapping function. Several feeds share a mapping.
MAPPINGS: dict[str, Callable[[Column], Mapping]] = {
    "Organization": organization,
    "Location": location,
    "Patient": patient,
    "Encounter": encounter,
    "EncounterED": encounter_ed,
    "EncounterICU": encounter_icu,
    "Medication": medication,
    "MedicationMix": medication_mix,
    "MedicationRequest": medication_request,
    "Specimen": specimen,
    "Condition": condition,
    "ConditionED": condition,
    "Procedure": procedure,
    "ProcedureED": procedure,
    "ProcedureICU": procedure_icu,
    "ObservationLabevents": observation_labevents,
    "ObservationMicroTest": observation_micro_test,
    "ObservationMicroOrg": observation_micro_org,
    "ObservationMicroSusc": observation_micro_susc,
    "ObservationChartevents": observation_chartevents,
    "ObservationDatetimeevents": observation_datetimeevents,
    "ObservationOutputevents": observation_outputevents,
    "ObservationED": observation_ed,
    "ObservationVitalSignsED": observation_vital_signs_ed,
    "MedicationDispense": medication_dispense,
    "MedicationDispenseED": medication_dispense_ed,
    "MedicationAdministration": medication_administration,
    "MedicationAdministrationICU": medication_administration_icu,
    "MedicationStatementED": medication_statement_ed,
}


def envelope(r: Column, resource_type: str) -> tuple[Extract, Column]:
    """The ``id`` column and the envelope error (resourceType, then id)."""
    rid = text(field(r, "id"))
    error = (
        F.when(~F.coalesce(raw_string(field(r, "resourceType")) == F.lit(resource_type), F.lit(False)),
               fail(WRONG_RESOURCE_TYPE))
        .when(rid.isNull(), fail(MISSING_ID))
    )
    return ok(rid), error
