"""Column expressions over VARIANT values: shape tests, text and number rendering.

Every function here takes and returns :class:`pyspark.sql.Column` objects, so the
work runs inside Spark's expression evaluator; nothing is computed row by row in
Python.

Text follows the flattening rules of the warehouse:

* ``text(x)``: a JSON string is trimmed of Unicode whitespace and a blank result
  becomes NULL; a list yields its first non-blank item (nested lists included);
  any other JSON type yields NULL.
* ``scalar_text(x)``: as ``text`` but numbers are kept, rendered the way
  Python's ``str`` renders the parsed JSON number (``7`` -> ``"7"``,
  ``7.0`` -> ``"7.0"``, ``0.00001`` -> ``"1e-05"``); booleans yield NULL.
"""

from __future__ import annotations

from tessera.functions import sql as F
from tessera.functions.sql import E as Column

# Characters that Python's str.strip() removes by default (str.isspace() is true):
# the ASCII controls 0x09-0x0D and 0x1C-0x1F, space, NEL, no-break space, the
# Ogham space mark, the typographic spaces U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# Significant digits that survive a decimal -> binary double -> shortest text
# round trip unchanged.
_EXACT_DIGITS = 15


def strip_text(col: Column) -> Column:
    """Trim Unicode whitespace from both ends of a string column."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """Trim a string column and turn an empty result into NULL."""
    return F.nullif(strip_text(col), F.lit(""))


# --------------------------------------------------------------------------
# Shape tests
# --------------------------------------------------------------------------

def field(x: Column, name: str) -> Column:
    """Child ``name`` of a variant object (SQL NULL when absent or not an object)."""
    return F.try_variant_get(x, f"$['{name}']", "variant")


def vtype(x: Column) -> Column:
    """Variant type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ..."""
    return F.schema_of_variant(x)


def is_absent(x: Column) -> Column:
    """True for a missing field or a JSON null."""
    return x.isNull() | F.coalesce(F.is_variant_null(x), F.lit(False))


def is_object(x: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.coalesce(F.try_variant_get(x, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(x: Column) -> Column:
    """The items of a JSON list as array<variant>; NULL for anything else."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_array(x: Column) -> Column:
    return F.coalesce(as_array(x).isNotNull(), F.lit(False))


def list_items(x: Column) -> Column:
    """The items of a JSON list in order, with all lists inside it opened.

    Each round opens one level. A value cannot nest deeper than it has opening
    brackets, so their number is enough; lists of plain items need no round.
    """
    def opened(items: Column) -> Column:
        return F.flatten(F.transform(items, lambda i: F.when(is_array(i), as_array(i)).otherwise(F.array(i))))

    def deep(items: Column) -> Column:
        brackets = F.length(F.regexp_replace(F.to_json(x), r"[^\[]", ""))
        return F.when(F.get(F.filter(items, is_array), 0).isNotNull(), F.repeated(items, brackets, opened)).otherwise(items)

    return let(as_array(x), deep)


def is_string(x: Column) -> Column:
    return F.try_variant_get(x, "$", "binary").isNotNull()


def raw_string(x: Column) -> Column:
    """The text of a JSON string value, unmodified; NULL for other types.

    Of all JSON values, only strings convert to bytes. Asking for the type's name
    instead would describe everything that a list or object holds.
    """
    return F.try_variant_get(x, "$", "binary").cast("string")


def first_of(arr: Column, fn) -> Column:
    """First non-NULL result of ``fn`` over the items of an array column."""
    return F.get(F.filter(F.transform(arr, fn), lambda v: v.isNotNull()), 0)


def mapping_first(values: Column, fn, where=None) -> Column:
    """First non-NULL ``fn(item)`` over the object items of a list (NULL for a non-list)."""
    items = as_array(values)
    if where is None:
        return first_of(items, fn)
    return first_of(items, lambda i: F.when(where(i), fn(i)))


def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and hand it to ``fn`` as a lambda variable.

    Expressions that use a sub-result several times would otherwise copy its
    whole tree into each use; binding it keeps plans linear in size and the
    sub-result computed once per row.
    """
    return F.get(F.transform(F.array(value), fn), 0)


# --------------------------------------------------------------------------
# Text
# --------------------------------------------------------------------------

def plain_text(x: Column) -> Column:
    """A JSON string trimmed, blank -> NULL; every other JSON type -> NULL."""
    return blank_to_null(raw_string(x))


def text(x: Column) -> Column:
    """First non-blank trimmed string in ``x`` itself or, for a list, its items."""
    return F.each("text", lambda v: F.coalesce(plain_text(v), F.when(is_array(v), first_of(list_items(v), plain_text))), x)


# --------------------------------------------------------------------------
# Numbers
# --------------------------------------------------------------------------

_NUMBER = r"^([-+]?)([0-9]*)\.?([0-9]*)(?:[eE]([-+]?[0-9]+))?$"


def _layout(q: Column) -> Column:
    """Lay out significant digits ``d`` with decimal point position ``pt``."""
    d, pt = q["d"], q["pt"]
    n = F.length(d)
    sci_exp = pt - 1
    positional = (
        F.when(pt <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -pt), d))
        .when(pt >= n, F.concat(d, F.repeat(F.lit("0"), pt - n), F.lit(".0")))
        .otherwise(F.concat(F.left(d, pt), F.lit("."), F.right(d, n - pt)))
    )
    scientific = F.concat(
        F.left(d, F.lit(1)),
        F.when(n > 1, F.concat(F.lit("."), F.right(d, n - 1))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(sci_exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(sci_exp).cast("string"), 2, "0"),
    )
    laid = (
        F.when(d == "", F.lit("0.0"))
        .when((sci_exp >= -4) & (sci_exp < 16), positional)
        .otherwise(scientific)
    )
    return F.concat(F.when(q["neg"], F.lit("-")).otherwise(F.lit("")), laid)


def _digits(p: Column) -> Column:
    """Significant digits and decimal point position of parsed number parts."""
    all_digits = F.concat(p["ip"], p["fp"])
    return let(all_digits, lambda a: let(F.regexp_replace(a, r"^0+", ""), lambda nl: F.struct(
        p["neg"].alias("neg"),
        F.regexp_replace(nl, r"0+$", "").alias("d"),
        (F.length(p["ip"]) + p["ex"] - (F.length(a) - F.length(nl))).alias("pt"),
    )))


def python_float_text(num: Column) -> Column:
    """Render numeric text the way Python's ``repr(float)`` does.

    ``num`` is a plain decimal (``"0.00001"``, ``"12"``) or Java double text
    (``"1.0E16"``, ``"1.2345E-5"``). Digits are kept; only their layout changes:
    positional notation for decimal exponents -4..15 with at least one
    fractional digit, otherwise ``d.ddde+XX`` with a signed, two-digit exponent.
    """

    def parts(n: Column) -> Column:
        return F.struct(
            (F.regexp_extract(n, _NUMBER, 1) == "-").alias("neg"),
            F.regexp_extract(n, _NUMBER, 2).alias("ip"),
            F.regexp_extract(n, _NUMBER, 3).alias("fp"),
            F.coalesce(F.nullif(F.regexp_extract(n, _NUMBER, 4), F.lit("")).cast("int"), F.lit(0)).alias("ex"),
        )

    return F.when(num.isNotNull(), let(num, lambda n: let(parts(n), lambda p: let(_digits(p), _layout))))


def _significant_digits(num: Column) -> Column:
    mantissa_digits = F.regexp_replace(F.regexp_replace(num, r"[eE].*$", ""), r"[^0-9]", "")
    return F.length(F.regexp_replace(mantissa_digits, r"^0+|0+$", ""))


def number_text(x: Column) -> Column:
    """Python ``str`` of a JSON number held in a variant; NULL for other types.

    Integers keep all their digits. Fractions and exponent forms become a
    binary double in Python, so they are rendered like ``repr(float)``: exact
    decimals of up to 15 significant digits are laid out from their own digits,
    longer ones from the double's shortest text.
    """

    def typed(v: Column) -> Column:
        return F.struct(vtype(v).alias("t"), F.try_variant_get(v, "$", "string").alias("s"),
                        F.try_variant_get(v, "$", "double").cast("string").alias("dbl"))

    def render(q: Column) -> Column:
        t, s = q["t"], q["s"]
        is_int = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        is_decimal = t.startswith("DECIMAL")
        is_double = t.isin("DOUBLE", "FLOAT")
        float_src = F.when(is_decimal & (_significant_digits(s) <= _EXACT_DIGITS), s).otherwise(q["dbl"])
        return F.when(is_int, s).when(is_decimal | is_double, python_float_text(float_src))

    return let(typed(x), render)


def plain_number(x: Column) -> Column:
    """:func:`number_text` of integers and of decimals with few digits, by compiled expressions; NULL for the rest."""
    kind, digits = vtype(x), F.try_variant_get(x, "$", "string")
    return F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), digits).when(
        kind.startswith("DECIMAL"), F.when(digits.rlike(r"^-?[0-9]{1,9}\.[0-9]{0,3}[1-9]$"), digits).when(
            digits.rlike("^-?[1-9][0-9]{0,8}$"), F.concat(digits, F.lit(".0"))))


def plain_scalar(x: Column) -> Column:
    """A text or a common number, by compiled expressions; NULL for the rest."""
    return F.coalesce(plain_text(x), plain_number(x))


def scalar_text(x: Column) -> Column:
    """First usable scalar as text: trimmed strings and numbers; lists searched in order."""
    def single(v: Column) -> Column:
        return F.when(is_string(v), plain_text(v)).otherwise(F.coalesce(plain_number(v), number_text(v)))

    return F.each("scalar_text", lambda v: F.coalesce(plain_scalar(v), F.when(
        is_array(v), first_of(list_items(v), single)).otherwise(number_text(v))), x)
