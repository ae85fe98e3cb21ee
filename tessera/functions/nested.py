"""Extractors for nested FHIR structures, written as Spark column expressions.

An extractor returns an :class:`Extract`: one struct column ``pair`` with the
value ``v`` and the error ``e``. The error is one of the codes below or NULL. A
record keeps the first error in column order, so the order in which a mapping
lists its extractors matters.

Combinators that need both halves of an extract share its pair
(:func:`~tessera.functions.sql.shared`), so nested extractions stay linear in
plan size and are evaluated once per row.

Lists are walked in order and stop at the first item that yields either a value
or an error, which reproduces "first usable item" selection together with the
rule that a malformed item only matters if it is reached before a value.
"""

from __future__ import annotations

from functools import wraps
from typing import Callable

from tessera.functions import sql as F
from tessera.functions.sql import E as Column

from tessera.functions.values import (
    as_array,
    field,
    is_absent,
    is_array,
    is_object,
    is_string,
    mapping_first,
    plain_text,
    raw_string,
    strip_text,
    text,
)

# Error codes, in the order the checks of one field are made.
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
WRONG_RESOURCE_TYPE = "wrong_resource_type"
MISSING_ID = "missing_id"
BAD_SHAPE = "bad_shape"
MISSING_REFERENCE = "missing_reference"
MALFORMED_REFERENCE = "malformed_reference"
WRONG_REFERENCE_TYPE = "wrong_reference_type"
BAD_EXTENSION = "bad_extension"

ERROR_CODES = (
    INVALID_JSON, NOT_OBJECT, WRONG_RESOURCE_TYPE, MISSING_ID, BAD_SHAPE,
    MISSING_REFERENCE, MALFORMED_REFERENCE, WRONG_REFERENCE_TYPE, BAD_EXTENSION,
)

# A literal reference: resource type, a slash and an id of 1-64 characters.
REFERENCE_PATTERN = r"\A([A-Za-z][A-Za-z0-9]*)/([A-Za-z0-9.\-]{1,64})\z"


def _null() -> Column:
    return F.lit(None).cast("string")


def pair(value: Column, error: Column | None = None) -> Column:
    return F.struct(value.cast("string").alias("v"), (error if error is not None else _null()).alias("e"))


class Extract:
    """A value and its error; ``pair`` holds both as one struct column (``v``, ``e``)."""

    def __init__(self, value: Column, error: Column | None = None, both: Column | None = None):
        self.value = value
        self.error = error if error is not None else _null()
        self.pair = both if both is not None else pair(self.value, self.error)

    @classmethod
    def of(cls, pair_col: Column) -> "Extract":
        both = F.shared(pair_col)
        return cls(both["v"], both["e"], both)

    def then(self, fn: Callable[[Column, Column], tuple[Column, Column]]) -> "Extract":
        """A new extract from this one's value and error, evaluated once."""
        return Extract(*fn(F.shared(self.value), F.shared(self.error)))


def closed(extractor: Callable[..., Extract]) -> Callable[..., Extract]:
    """Outside of lambdas, let an extractor share its own values, and evaluate it whole."""

    @wraps(extractor)
    def run(*args, **options) -> Extract:
        if F.in_lambda():
            return extractor(*args, **options)
        return Extract.of(F.scoped(lambda: extractor(*args, **options).pair))

    return run


def usually(value: Column, otherwise: Extract) -> Extract:
    """``value`` where it is not NULL, without error; else what the full rules give.

    Lambdas are interpreted, plain expressions are compiled. Asking first for the
    place where clean records keep a value spares most of them the lambdas.
    """
    if F.in_lambda():
        return otherwise
    return Extract.of(F.when(value.isNotNull(), pair(value)).otherwise(otherwise.pair))


def ok(value: Column) -> Extract:
    return Extract(value)


def fail(code: str) -> Column:
    return F.lit(code)


# --------------------------------------------------------------------------
# Walking lists
# --------------------------------------------------------------------------

def walk(items: Column, visit: Callable[[Column], Extract],
         stop: Callable[[Column, Column], Column] | None = None) -> Extract:
    """Visit ``items`` in order; the first item whose step stops decides.

    By default a step stops when it yields a value or an error; ``stop(item,
    pair)`` overrides that. Reaching the end of the list gives NULL without
    error.
    """

    def as_struct(item: Column) -> Column:
        p = F.shared(visit(item).pair)
        halt = stop(item, p) if stop is not None else (p["v"].isNotNull() | p["e"].isNotNull())
        return F.struct(F.coalesce(halt, F.lit(False)).alias("stop"), p["v"].alias("v"), p["e"].alias("e"))

    hit = F.shared(F.get(F.filter(F.transform(items, as_struct), lambda s: s["stop"]), 0))
    return Extract(hit["v"], hit["e"])


def mapping_text(values: Column, key: str, where: Callable[[Column], Column] | None = None) -> Column:
    """First non-blank text of ``key`` among the object items of a list.

    Anything that is not a list gives NULL; items that are not objects, or
    that fail ``where``, are skipped.
    """
    return mapping_first(values, lambda i: text(field(i, key)), where)


# --------------------------------------------------------------------------
# Codes
# --------------------------------------------------------------------------

def codings(container: Column, key: str) -> Column:
    """First non-blank ``coding[].<key>`` of a concept; NULL when not an object."""
    return F.each(f"coding {key}", lambda c: mapping_text(field(c, "coding"), key), container)


def first_coding(x: Column, key: str) -> Column:
    """The ``key`` of a concept's first coding, if that is a text."""
    return plain_text(F.try_variant_get(x, f"$['coding'][0]['{key}']", "variant"))


def concept(x: Column, key: str, strict: bool = True) -> Extract:
    """``coding[].<key>`` of a concept that, when present, must be an object.

    With ``strict=False`` a non-object concept silently gives NULL.
    """
    return usually(first_coding(x, key), _concept(x, key, strict))


@closed
def _concept(x: Column, key: str, strict: bool) -> Extract:
    value = codings(x, key)
    if not strict:
        return ok(value)
    return Extract(value, F.when(~is_absent(x) & ~is_object(x), fail(BAD_SHAPE)))


def concept_list(x: Column, key: str, lone_object: bool) -> Extract:
    """``coding[].<key>`` over a list of concepts, visited in order.

    The first item with a value decides; a non-object item reached before it
    rejects. A lone object counts as a one-item list when ``lone_object`` is
    true and rejects otherwise; any other non-list rejects.
    """
    return usually(first_coding(F.try_variant_get(x, "$[0]", "variant"), key), _concept_list(x, key, lone_object))


@closed
def _concept_list(x: Column, key: str, lone_object: bool) -> Extract:
    def visit(item: Column) -> Extract:
        return Extract(codings(item, key), F.when(~is_object(item), fail(BAD_SHAPE)))

    items = F.when(F.lit(lone_object) & is_object(x), F.array(x)).otherwise(as_array(x))
    listed = walk(items, visit)
    shape = F.when(~is_absent(x) & ~is_array(x) & ~(F.lit(lone_object) & is_object(x)), fail(BAD_SHAPE))
    return listed.then(lambda v, e: (F.when(shape.isNull(), v), F.coalesce(shape, e)))


# --------------------------------------------------------------------------
# References
# --------------------------------------------------------------------------

def parse_reference(ref_value: Column, rtype: str | Column) -> Extract:
    """Check the ``reference`` text of a reference object and return its id.

    Absent/null or blank text -> missing_reference; a non-string or text that is
    not ``Type/id`` -> malformed_reference; another type -> wrong_reference_type.
    """

    r = F.shared(ref_value)
    t = F.shared(strip_text(raw_string(r)))
    error = F.shared(
        F.when(is_absent(r), fail(MISSING_REFERENCE))
        .when(~is_string(r), fail(MALFORMED_REFERENCE))
        .when(t == "", fail(MISSING_REFERENCE))
        .when(~t.rlike(REFERENCE_PATTERN), fail(MALFORMED_REFERENCE))
        .when(F.regexp_extract(t, REFERENCE_PATTERN, 1) != rtype, fail(WRONG_REFERENCE_TYPE))
    )
    return Extract(F.when(error.isNull(), F.regexp_extract(t, REFERENCE_PATTERN, 2)), error)


def ref(x: Column, rtype: str) -> Extract:
    """A reference object: absent -> NULL, otherwise it must be valid."""
    return usually(plain_reference(x, rtype), _ref(x, rtype))


def plain_reference(x: Column, rtype: str) -> Column:
    """The id of a well-formed reference; NULL otherwise. Only a string can match, so its type needs no look."""
    found = F.regexp_extract(F.try_variant_get(x, "$['reference']", "string"), rf"\A{rtype}/([A-Za-z0-9.\-]{{1,64}})\z", 1)
    return F.nullif(found, F.lit(""))


@closed
def _ref(x: Column, rtype: str) -> Extract:
    def check(wanted: Column) -> Column:
        v = wanted["v"]
        inner = parse_reference(field(v, "reference"), wanted["rtype"])
        return pair(F.when(~is_absent(v) & is_object(v), inner.value),
                    F.when(is_absent(v), _null()).when(~is_object(v), fail(BAD_SHAPE)).otherwise(inner.error))

    return Extract.of(F.each("ref", check, F.struct(x.alias("v"), F.lit(rtype).alias("rtype"))))


def required_ref(x: Column, rtype: str) -> Extract:
    """A reference object that must be present and valid (child link columns)."""

    v = F.shared(x)
    inner = parse_reference(field(v, "reference"), rtype)
    return Extract(F.when(is_object(v), inner.value),
                   F.when(is_absent(v), fail(MISSING_REFERENCE)).when(~is_object(v), fail(BAD_SHAPE)).otherwise(inner.error))


def _usable_reference(item: Column) -> Column:
    r = field(item, "reference")
    return is_string(r) & (strip_text(raw_string(r)) != "")


def first_ref(x: Column, rtype: str, lone_as_list: bool = False) -> Extract:
    """First usable reference of a list of reference objects.

    Items whose ``reference`` is missing, blank or not a string are skipped;
    the first remaining item decides, and a non-object item reached first
    rejects. A lone object is checked like :func:`ref`, or, with
    ``lone_as_list``, like a one-item list. Any other non-list rejects.
    """
    return usually(plain_reference(F.try_variant_get(x, "$[0]", "variant"), rtype), _first_ref(x, rtype, lone_as_list))


@closed
def _first_ref(x: Column, rtype: str, lone_as_list: bool) -> Extract:
    def visit(item: Column) -> Extract:
        parsed = parse_reference(field(item, "reference"), rtype)
        usable = F.coalesce(_usable_reference(item), F.lit(False))
        return parsed.then(lambda v, e: (
            F.when(is_object(item) & usable, v),
            F.when(~is_object(item), fail(BAD_SHAPE)).when(usable, e),
        ))

    def stop(item: Column, p: Column) -> Column:
        return ~is_object(item) | F.coalesce(_usable_reference(item), F.lit(False))

    v = F.shared(x)
    listed = walk(as_array(v), visit, stop)
    lone = walk(F.array(v), visit, stop) if lone_as_list else parse_reference(field(v, "reference"), rtype)
    chosen = Extract.of(F.when(is_object(v), lone.pair).otherwise(listed.pair))
    return Extract(
        F.when(is_object(v) | is_array(v), chosen.value),
        F.when(is_absent(v), _null()).when(~is_object(v) & ~is_array(v), fail(BAD_SHAPE)).otherwise(chosen.error),
    )


# --------------------------------------------------------------------------
# Objects and small helpers
# --------------------------------------------------------------------------

def strict_object(x: Column) -> Column:
    """bad_shape when ``x`` is present but not an object."""
    return F.when(~is_absent(x) & ~is_object(x), fail(BAD_SHAPE))


def strict_list(x: Column) -> Column:
    """bad_shape when ``x`` is present but not a list."""
    return F.when(~is_absent(x) & ~is_array(x), fail(BAD_SHAPE))


def identifier_pick(values: Column, fragment: str | None, fallback: bool) -> Column:
    """Identifier value chosen by system: the first non-blank ``value`` of the
    items whose system text, lower-cased, contains ``fragment``; optionally
    falling back to the first non-blank value of any item."""
    if fragment is None:
        return mapping_text(values, "value")
    matched = mapping_text(values, "value", where=lambda i: F.coalesce(
        F.lower(text(field(i, "system"))).contains(fragment), F.lit(False)))
    if fallback:
        return F.coalesce(matched, mapping_text(values, "value"))
    return matched
