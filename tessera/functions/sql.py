"""Spark SQL expression text with the small part of the Column API the mappings use.

Building a validation expression call by call through ``pyspark.sql.functions``
costs one JVM round trip per node, and a feed's mapping has tens of thousands
of nodes. The same expressions written as SQL text are built in Python alone
and handed to Spark once per column with :func:`column`, where the SQL parser
turns them into exactly the expressions the functions would have built.

:class:`E` mirrors the Column methods used here (operators, ``when`` chains,
``isNull``, ``cast``, ``alias``, field access); the module functions mirror
their namesakes in ``pyspark.sql.functions``. Higher-order functions take
Python callables, as there, and render them as SQL lambdas.

Long expressions that apply to many values, such as "the trimmed text of this
field", are not written out for each. :func:`each` gathers the values that occur
in the same lambda (or in one :func:`scoped` expression) into an array, over which
the expression stands once. Equal values are evaluated once.
"""

from __future__ import annotations

import itertools
import re
import threading
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as _F

_names = itertools.count()


def _quote(text: str) -> str:
    """A SQL string literal; backslashes, quotes and non-ASCII characters escaped."""
    out = []
    for ch in text:
        code = ord(ch)
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif 0x20 <= code < 0x7F:
            out.append(ch)
        elif code <= 0xFFFF:
            out.append(f"\\u{code:04x}")
        else:
            code -= 0x10000
            out.append(f"\\u{0xD800 + (code >> 10):04x}\\u{0xDC00 + (code & 0x3FF):04x}")
    return "'" + "".join(out) + "'"


def _sql(value) -> str:
    if isinstance(value, E):
        return value.sql
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str):
        return _quote(value)
    raise TypeError(f"cannot render {value!r} as SQL")


class E:
    """An expression as SQL text (optionally named, for struct fields)."""

    __slots__ = ("sql", "name")
    __hash__ = None

    def __init__(self, sql: str, name: str | None = None):
        self.sql = sql
        self.name = name

    def _bin(self, op: str, other) -> "E":
        return E(f"({self.sql} {op} {_sql(other)})")

    def __and__(self, other): return self._bin("AND", other)
    def __rand__(self, other): return E(f"({_sql(other)} AND {self.sql})")
    def __or__(self, other): return self._bin("OR", other)
    def __ror__(self, other): return E(f"({_sql(other)} OR {self.sql})")
    def __invert__(self): return E(f"(NOT {self.sql})")
    def __eq__(self, other): return self._bin("=", other)
    def __ne__(self, other): return self._bin("!=", other)
    def __lt__(self, other): return self._bin("<", other)
    def __le__(self, other): return self._bin("<=", other)
    def __gt__(self, other): return self._bin(">", other)
    def __ge__(self, other): return self._bin(">=", other)
    def __add__(self, other): return self._bin("+", other)
    def __sub__(self, other): return self._bin("-", other)
    def __rsub__(self, other): return E(f"({_sql(other)} - {self.sql})")
    def __neg__(self): return E(f"(- {self.sql})")

    def isNull(self) -> "E":
        return E(f"({self.sql} IS NULL)")

    def isNotNull(self) -> "E":
        return E(f"({self.sql} IS NOT NULL)")

    def isin(self, *values) -> "E":
        return E(f"({self.sql} IN ({', '.join(_sql(v) for v in values)}))")

    def startswith(self, prefix: str) -> "E":
        return E(f"startswith({self.sql}, {_sql(prefix)})")

    def endswith(self, suffix: str) -> "E":
        return E(f"endswith({self.sql}, {_sql(suffix)})")

    def contains(self, part) -> "E":
        return E(f"contains({self.sql}, {_sql(part)})")

    def rlike(self, pattern: str) -> "E":
        return E(f"({self.sql} RLIKE {_sql(pattern)})")

    def cast(self, data_type: str) -> "E":
        return E(f"CAST({self.sql} AS {data_type})")

    def alias(self, name: str) -> "E":
        return E(self.sql, name)

    def __getitem__(self, key) -> "E":
        if isinstance(key, str):
            return E(f"({self.sql}).`{key}`")
        return E(f"get({self.sql}, {_sql(key)})")

    def when(self, condition, value) -> "E":
        raise TypeError("when() applies to a CASE expression")


class Case(E):
    """``CASE WHEN ... END`` built by ``when(...).when(...).otherwise(...)``."""

    __slots__ = ("branches", "default")

    def __init__(self, branches, default=None):
        self.branches = branches
        self.default = default
        whens = " ".join(f"WHEN {_sql(c)} THEN {_sql(v)}" for c, v in branches)
        tail = f" ELSE {_sql(default)}" if default is not None else ""
        super().__init__(f"CASE {whens}{tail} END")

    def when(self, condition, value) -> "Case":
        return Case(self.branches + [(condition, value)])

    def otherwise(self, value) -> "Case":
        return Case(self.branches, value)


class _Scope:
    """What one lambda gathers: per level and name, the function and its arguments.

    A value that uses other gathered ones stands a level above them.
    """

    def __init__(self):
        self.number = next(_names)
        self.levels: list[dict[str, tuple[Callable[[E], E] | None, list[str]]]] = []

    def mark(self, name: str, fn: Callable[[E], E] | None, value: str) -> str:
        level = max((int(m) + 1 for m in re.findall(rf"@{self.number}\.(\d+)\.", value)), default=0)
        if level == len(self.levels):
            self.levels.append({})
        _, arguments = self.levels[level].setdefault(name, (fn, []))
        if value not in arguments:
            arguments.append(value)
        return f"@{self.number}.{level}.{list(self.levels[level]).index(name)}.{arguments.index(value)}@"


_open = threading.local()


def scoped(build: Callable[[], E]) -> E:
    """What ``build`` returns, with the values gathered meanwhile evaluated before it."""
    scopes = _open.__dict__.setdefault("scopes", [])
    scopes.append(scope := _Scope())
    try:
        body = _sql(build())
    finally:
        scopes.pop()
    for level in reversed(range(len(scope.levels))):
        name, fields, found = f"x{next(_names)}", [], {}
        for i, (fn, arguments) in enumerate(scope.levels[level].values()):
            if fn is not None and len(arguments) > 1:
                fields.append(E(f"transform(array({', '.join(arguments)}), {_lambda(fn)})", f"f{i}"))
                found |= {(i, j): f"get({name}.f{i}, {j})" for j in range(len(arguments))}
                continue
            for j, argument in enumerate(arguments):
                only = argument if fn is None else scoped(lambda: fn(E(argument))).sql
                if body.count(f"@{scope.number}.{level}.{i}.{j}@") > 1:
                    fields.append(E(only, f"f{i}_{j}"))
                    only = f"{name}.f{i}_{j}"
                found[i, j] = only
        body = re.sub(rf"@{scope.number}\.{level}\.(\d+)\.(\d+)@", lambda m: found[int(m[1]), int(m[2])], body)
        if fields:
            body = f"get(transform(array({struct(*fields).sql}), {name} -> {body}), 0)"
    return E(body)


def each(name: str, fn: Callable[[E], E], value: E) -> E:
    """``fn(value)``; within a lambda, ``fn`` is written once for all values that come under the same name."""
    scopes = _open.__dict__.get("scopes")
    return E(scopes[-1].mark(name, fn, value.sql)) if scopes else scoped(lambda: fn(value))


def shared(value: E) -> E:
    """``value``, evaluated once however often the result is used."""
    scopes = _open.__dict__.get("scopes")
    return E(scopes[-1].mark("", None, value.sql)) if scopes else value


def in_lambda() -> bool:
    """Whether values are being gathered."""
    return bool(_open.__dict__.get("scopes"))


def _lambda(fn: Callable[[E], E]) -> str:
    name = f"x{next(_names)}"
    return f"{name} -> {scoped(lambda: fn(E(name))).sql}"


def _call(name: str, *args) -> E:
    return E(f"{name}({', '.join(_sql(a) for a in args)})")


def column(expr: E) -> Column:
    """The Spark column for an expression (one parse on the JVM side)."""
    out = _F.expr(expr.sql)
    return out.alias(expr.name) if expr.name else out


def col(name: str) -> E:
    return E(f"`{name}`")


def lit(value) -> E:
    return E(_sql(value))


def when(condition, value) -> Case:
    return Case([(condition, value)])


def coalesce(*cols) -> E:
    return _call("coalesce", *cols)


def struct(*cols: E) -> E:
    fields = []
    for c in cols:
        if not c.name:
            raise ValueError("struct fields need names")
        fields += [_quote(c.name), c.sql]
    return E(f"named_struct({', '.join(fields)})")


def array(*cols) -> E:
    return _call("array", *cols)


def get(arr, index) -> E:
    return _call("get", arr, index)


def transform(arr, fn: Callable[[E], E]) -> E:
    return E(f"transform({_sql(arr)}, {_lambda(fn)})")


def filter(arr, fn: Callable[[E], E]) -> E:
    return E(f"filter({_sql(arr)}, {_lambda(fn)})")


_PATH = re.compile(r"try_variant_get\((\(?[\w`.()]+), '(\$[^()]*)', 'variant'\)")


def try_variant_get(v, path: str, data_type: str) -> E:
    """A part of a variant; a part of a part is read by one longer path, without copying what lies between."""
    if part := _PATH.fullmatch(v.sql):
        return E(f"try_variant_get({part[1]}, '{part[2]}{_quote(path[1:])[1:]}, {_quote(data_type)})")
    return _call("try_variant_get", v, path, data_type)


def schema_of_variant(v) -> E:
    return _call("schema_of_variant", v)


def is_variant_null(v) -> E:
    return _call("is_variant_null", v)


def btrim(s, chars) -> E:
    return _call("btrim", s, chars)


def nullif(a, b) -> E:
    return _call("nullif", a, b)


def regexp_extract(s, pattern: str, group: int) -> E:
    return _call("regexp_extract", s, pattern, group)


def regexp_replace(s, pattern: str, replacement: str) -> E:
    return _call("regexp_replace", s, pattern, replacement)


def concat(*cols) -> E:
    return _call("concat", *cols)


def length(s) -> E:
    return _call("length", s)


def left(s, n) -> E:
    return _call("left", s, n)


def right(s, n) -> E:
    return _call("right", s, n)


def repeat(s, n) -> E:
    return _call("repeat", s, n)


def lpad(s, n, pad) -> E:
    return _call("lpad", s, n, pad)


def abs(x) -> E:
    return _call("abs", x)


def lower(s) -> E:
    return _call("lower", s)


def flatten(arr) -> E:
    return _call("flatten", arr)


def to_json(v) -> E:
    return _call("to_json", v)


def repeated(start, rounds, fn: Callable[[E], E]) -> E:
    """``fn`` applied ``rounds`` times in a row, at least once."""
    name = f"x{next(_names)}"
    return E(f"aggregate(sequence(1, {_sql(rounds)}), {_sql(start)}, ({name}, {name}r) -> {scoped(lambda: fn(E(name))).sql})")
